"""DuckDB statements that state, independently of Spark, what the jobs return.

Each constant is one SELECT over the landing tables registered as views under their own names
(``tap_records``, ``monthly_records``, ``landing_files``, ``ingest_log``). The test suite runs
them with DuckDB and compares their rows with the Spark jobs of the same name. They restate the
rules in a second engine; they are not used by the jobs.
"""

from __future__ import annotations

from catraca.functions.numbers import GROUPED_INTEGER, PLAIN_DECIMAL
from catraca.schema import MONTH_ABBREVIATIONS, PORTUGUESE_ACCENTS, PORTUGUESE_PLAIN

# d/M/yyyy with an optional H:mm, :ss and .fraction, after '-' has become '/'; and ISO dates with the same times.
DAYFIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?)?$"
ISO = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?)?$"
WHITESPACE = r"[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{WHITESPACE}+|{WHITESPACE}+$', '', 'g')"


def _num_text(c: str) -> str:
    return f"nullif({_strip(f'replace({c}, ' + repr('R$') + ', ' + repr('') + ')')}, '')"


def _normalised(c: str) -> str:
    s = _num_text(c)
    return (
        f"(CASE WHEN contains({s}, ',') THEN translate({s}, ',.', '.') "
        f"WHEN regexp_full_match({s}, '{GROUPED_INTEGER}') THEN replace({s}, '.', '') ELSE {s} END)"
    )


def _num(c: str) -> str:
    t = _normalised(c)
    return f"(CASE WHEN regexp_full_match({t}, '{PLAIN_DECIMAL}') THEN CAST({t} AS DOUBLE) END)"


def _bad(c: str) -> str:
    return f"coalesce({_num_text(c)} IS NOT NULL AND NOT regexp_full_match({_normalised(c)}, '{PLAIN_DECIMAL}'), false)"


def _ts_from(t: str, pattern: str, dayfirst: bool) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({t}, '{pattern}', {i})"

    y, m, d = (g(3), g(2), g(1)) if dayfirst else (g(1), g(2), g(3))
    hour = f"CAST(coalesce(nullif({g(4)}, ''), '0') AS INTEGER)"
    minute = f"CAST(coalesce(nullif({g(5)}, ''), '0') AS INTEGER)"
    sec = f"CAST(coalesce(nullif({g(6)}, ''), '0') || '.' || rpad({g(7)}, 6, '0') AS DECIMAL(8,6))"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{pattern}') THEN "
        f"try(make_timestamp(CAST({y} AS BIGINT), CAST({m} AS BIGINT), CAST({d} AS BIGINT), {hour}, {minute}, CAST({sec} AS DOUBLE))) END)"
    )


def _ts(c: str) -> str:
    return f"coalesce({_ts_from(f'translate({c}, {chr(39)}-{chr(39)}, {chr(39)}/{chr(39)})', DAYFIRST, True)}, {_ts_from(c, ISO, False)})"


def _band(c: str) -> str:
    return f"CAST(nullif(regexp_extract({c}, '[0-9]{{1,2}}', 0), '') AS INTEGER)"


def _month(c: str) -> str:
    key = f"left(regexp_replace(translate(lower({c}), '{PORTUGUESE_ACCENTS}', '{PORTUGUESE_PLAIN}'), '[^a-z]', '', 'g'), 3)"
    names = ", ".join(f"'{m}'" for m in MONTH_ABBREVIATIONS)
    return f"CAST(coalesce(nullif(list_position([{names}], {key}), 0), 1) AS INTEGER)"


def _raw_label(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR {c} = '' THEN 'nan' ELSE {_strip(c)} END)"


DAILY_PATHS = """
SELECT DISTINCT source_path FROM landing_files
WHERE contains(lower(file_name), 'transacao_be_publico') AND ends_with(lower(file_name), '.csv')
"""

DAILY_LINES = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT t.*, row_number() OVER (PARTITION BY source_path, line_no) AS rn
  FROM tap_records t WHERE source_path IN ({DAILY_PATHS})
) WHERE rn = 1
"""

LINE_FIELDS = f"""
SELECT source_path, line_no, data, hora, data_hora, operadora, qtd, linha, cartao,
  {_ts('data')} AS ts_d, {_ts('data_hora')} AS ts_t, {_band('hora')} AS band,
  CASE WHEN operadora IS NULL THEN NULL WHEN operadora = '' THEN 'nan' ELSE {_strip('operadora')} END AS op,
  {_bad('qtd')} AS bad,
  CASE WHEN {_bad('qtd')} THEN NULL ELSE coalesce({_num('qtd')}, 1.0) END AS quantity
FROM ({DAILY_LINES})
"""

LINES_RESOLVED = f"""
WITH fields AS ({LINE_FIELDS}),
roles AS (
  SELECT source_path, bool_or(data IS NOT NULL) AS f_data, bool_or(hora IS NOT NULL) AS f_hora,
         bool_or(data_hora IS NOT NULL) AS f_dt, bool_or(operadora IS NOT NULL) AS f_op, bool_or(bad) AS f_bad
  FROM fields GROUP BY source_path
)
SELECT f.*, r.f_bad,
  CASE WHEN f_dt AND NOT f_data THEN CAST(ts_t AS DATE) WHEN f_data THEN CAST(ts_d AS DATE) END AS data_referencia,
  CAST(CASE WHEN f_dt AND NOT f_data THEN hour(ts_t) WHEN f_data AND f_hora THEN band
       WHEN f_data THEN hour(ts_d) WHEN f_hora THEN band END AS INTEGER) AS hora_dia,
  coalesce(op, CASE WHEN f_op THEN 'nan' ELSE 'nao_informado' END) AS modal
FROM fields f JOIN roles r USING (source_path)
"""

HOURLY_ROLLUP = f"""
SELECT source_path, data_referencia, hora_dia, modal, CAST(sum(quantity) AS DOUBLE) AS total_validacoes
FROM ({LINES_RESOLVED})
WHERE NOT f_bad AND data_referencia IS NOT NULL AND hora_dia IS NOT NULL
GROUP BY ALL
"""

HOURLY_FACTS = f"""
SELECT DISTINCT data_referencia, hora_dia, lower({_strip('modal')}) AS modal, total_validacoes
FROM ({HOURLY_ROLLUP}) WHERE total_validacoes >= 0
"""

HOURLY_FACTS_MERGED = f"""
SELECT data_referencia, hora_dia, modal, total_validacoes FROM (
  SELECT data_referencia, hora_dia, lower({_strip('modal')}) AS modal, CAST(sum(total_validacoes) AS DOUBLE) AS total_validacoes
  FROM ({HOURLY_ROLLUP}) GROUP BY ALL
) WHERE total_validacoes >= 0
"""

DERIVE_DATE_HOUR = f"SELECT source_path, line_no, data_referencia, hora_dia FROM ({LINES_RESOLVED})"

DEFAULT_MODAL_QUANTITY = f"SELECT source_path, line_no, modal, quantity, bad FROM ({LINES_RESOLVED})"

UNION_LAYOUTS = f"SELECT source_path, line_no, data, hora, data_hora, operadora, linha, qtd, cartao FROM ({DAILY_LINES})"

MONTHLY_PATHS = """
SELECT min_by(source_path, (CASE WHEN starts_with(source_path, 'consolidado/') THEN 0 ELSE 1 END, source_path)) AS source_path
FROM landing_files
WHERE contains(lower(file_name), 'consolidadobe') AND NOT contains(lower(file_name), 'publico')
  AND ends_with(lower(file_name), '.csv')
GROUP BY lower(file_name)
"""

MONTHLY_PREPARED = f"""
SELECT source_path, line_no, {_raw_label('modal_operadora')} AS modal, {_num('qtd_transacoes')} AS total_validacoes,
  {_month('mes')} AS mes_referencia,
  CASE WHEN regexp_full_match({_strip('ano')}, '[0-9]{{4}}') AND CAST({_strip('ano')} AS INTEGER) >= 1
       THEN make_date(CAST({_strip('ano')} AS INTEGER), {_month('mes')}, 1) END AS data_referencia,
  {_num('vl_transacao')} AS valor_transacao, {_num('vl_linha')} AS valor_linha, {_num('vl_subsidio')} AS valor_subsidio,
  {_month('mes')} AS hora_dia
FROM (SELECT DISTINCT ON (source_path, line_no) * FROM monthly_records WHERE source_path IN ({MONTHLY_PATHS}))
"""

MONTHLY_FACTS = f"""
SELECT DISTINCT lower({_strip('modal')}) AS modal, total_validacoes, mes_referencia, data_referencia,
  valor_transacao, valor_linha, valor_subsidio, hora_dia
FROM ({MONTHLY_PREPARED})
WHERE data_referencia IS NOT NULL AND total_validacoes IS NOT NULL AND total_validacoes >= 0
"""

CLEAN_BR_NUMBERS = f"""
SELECT source_path, line_no, {_num('qtd_transacoes')} AS qtd_transacoes, {_num('vl_transacao')} AS vl_transacao,
  {_num('vl_linha')} AS vl_linha, {_num('vl_subsidio')} AS vl_subsidio,
  CAST(CAST({_bad('qtd_transacoes')} AS INTEGER) + CAST({_bad('vl_transacao')} AS INTEGER)
       + CAST({_bad('vl_linha')} AS INTEGER) + CAST({_bad('vl_subsidio')} AS INTEGER) AS INTEGER) AS bad_values
FROM (SELECT DISTINCT ON (source_path, line_no) * FROM monthly_records)
"""

CLEAN_MONTH_NAMES = f"SELECT mes, {_month('mes')} AS mes_referencia FROM (SELECT DISTINCT mes FROM monthly_records)"

CLEAN_HOUR_BANDS = f"SELECT hora, {_band('hora')} AS hora_dia FROM (SELECT DISTINCT hora FROM tap_records WHERE hora IS NOT NULL)"

MONTH_START_DATES = f"""
SELECT ano, mes,
  CASE WHEN regexp_full_match({_strip('ano')}, '[0-9]{{4}}') AND CAST({_strip('ano')} AS INTEGER) >= 1
       THEN make_date(CAST({_strip('ano')} AS INTEGER), {_month('mes')}, 1) END AS data_referencia
FROM (SELECT DISTINCT ano, mes FROM monthly_records)
"""

CLEAN_DAYFIRST_TIMESTAMPS = f"""
SELECT text, {_ts('text')} AS ts, CAST({_ts('text')} AS DATE) AS data_referencia, CAST(hour({_ts('text')}) AS INTEGER) AS hora_dia
FROM (SELECT DISTINCT text FROM (SELECT data AS text FROM tap_records UNION ALL SELECT data_hora FROM tap_records) WHERE text IS NOT NULL)
"""

CLEAN_LABELS = f"SELECT operadora, lower({_raw_label('operadora')}) AS modal FROM (SELECT DISTINCT operadora FROM tap_records)"


def _over_hourly(select: str) -> str:
    return f"WITH facts AS ({HOURLY_FACTS}) {select}"


def _over_monthly(select: str) -> str:
    return f"WITH facts AS ({MONTHLY_FACTS}) {select}"


VOLUME_BY_HOUR = _over_hourly("SELECT hora_dia, CAST(sum(total_validacoes) AS DOUBLE) AS total_validacoes FROM facts GROUP BY 1")
VOLUME_BY_HOUR_MODAL = _over_hourly(
    "SELECT hora_dia, modal, CAST(sum(total_validacoes) AS DOUBLE) AS total_validacoes FROM facts GROUP BY 1, 2"
)
PEAK_HOURS = _over_hourly(
    """SELECT CAST(row_number() OVER (ORDER BY total_validacoes DESC, hora_dia, modal) AS INTEGER) AS rank, hora_dia, modal, total_validacoes
    FROM (SELECT hora_dia, modal, CAST(sum(total_validacoes) AS DOUBLE) AS total_validacoes FROM facts GROUP BY 1, 2)
    QUALIFY rank <= 15"""
)
TOP_MODALS = _over_hourly(
    """SELECT CAST(row_number() OVER (ORDER BY total_validacoes DESC, modal) AS INTEGER) AS rank, modal, total_validacoes
    FROM (SELECT modal, CAST(sum(total_validacoes) AS DOUBLE) AS total_validacoes FROM facts GROUP BY 1)
    QUALIFY rank <= 4"""
)
TOP_MODAL_HOURLY_PROFILE = _over_hourly(
    """, top AS (SELECT modal FROM (SELECT modal, sum(total_validacoes) t FROM facts GROUP BY 1) ORDER BY t DESC, modal LIMIT 4)
    SELECT modal, hora_dia, CAST(sum(total_validacoes) AS DOUBLE) AS total_validacoes
    FROM facts WHERE modal IN (SELECT modal FROM top) GROUP BY 1, 2"""
).replace(") , top AS", "), top AS")
DAILY_SERIES_BY_MODAL = _over_hourly(
    "SELECT data_referencia, modal, CAST(sum(total_validacoes) AS DOUBLE) AS total_validacoes, count(*) AS hours FROM facts GROUP BY 1, 2"
)
MODAL_SHARE_BY_HOUR = _over_hourly(
    """, p AS (SELECT hora_dia, modal, CAST(sum(total_validacoes) AS DOUBLE) AS total_validacoes FROM facts GROUP BY 1, 2)
    SELECT hora_dia, modal, total_validacoes, sum(total_validacoes) OVER (PARTITION BY hora_dia) AS hour_total,
      CASE WHEN sum(total_validacoes) OVER (PARTITION BY hora_dia) <> 0
           THEN total_validacoes / sum(total_validacoes) OVER (PARTITION BY hora_dia) END AS share
    FROM p"""
).replace(") , p AS", "), p AS")
WEEKDAY_HOUR_PROFILE = _over_hourly(
    """SELECT CAST(isodow(data_referencia) AS INTEGER) AS weekday, hora_dia, modal, count(DISTINCT data_referencia) AS days,
      CAST(sum(total_validacoes) AS DOUBLE) AS total_validacoes, sum(total_validacoes) / count(DISTINCT data_referencia) AS mean_per_day
    FROM facts GROUP BY 1, 2, 3"""
)
PEAK_HOUR_BY_DAY = _over_hourly(
    """, h AS (SELECT data_referencia, hora_dia, CAST(sum(total_validacoes) AS DOUBLE) AS t FROM facts GROUP BY 1, 2)
    SELECT data_referencia, CAST(arg_max(hora_dia, (t, -hora_dia)) AS INTEGER) AS peak_hour, max(t) AS peak_total, sum(t) AS day_total,
      CASE WHEN sum(t) <> 0 THEN max(t) / sum(t) END AS peak_share
    FROM h GROUP BY 1"""
).replace(") , h AS", "), h AS")


def _describe(source: str) -> str:
    return f"""WITH facts AS ({source})
    SELECT count(total_validacoes) AS count, avg(total_validacoes) AS mean, stddev_samp(total_validacoes) AS std,
      CAST(min(total_validacoes) AS DOUBLE) AS min, quantile_cont(total_validacoes, 0.25) AS q25,
      quantile_cont(total_validacoes, 0.5) AS q50, quantile_cont(total_validacoes, 0.75) AS q75,
      CAST(max(total_validacoes) AS DOUBLE) AS max
    FROM facts"""


DESCRIBE_HOURLY_VOLUME = _describe(HOURLY_FACTS)
DESCRIBE_MONTHLY_VOLUME = _describe(MONTHLY_FACTS)

VOLUME_BY_MODAL = _over_monthly("SELECT modal, CAST(sum(total_validacoes) AS DOUBLE) AS total_validacoes FROM facts GROUP BY 1")
MONTHLY_SERIES = _over_monthly(
    "SELECT data_referencia, modal, CAST(sum(total_validacoes) AS DOUBLE) AS total_validacoes FROM facts GROUP BY 1, 2"
)
SUBSIDY_SHARE_BY_MODAL = _over_monthly(
    """SELECT data_referencia, modal, CAST(sum(total_validacoes) AS DOUBLE) AS total_validacoes,
      sum(valor_transacao) AS valor_transacao, sum(valor_linha) AS valor_linha, sum(valor_subsidio) AS valor_subsidio,
      CASE WHEN sum(valor_linha) <> 0 THEN sum(valor_subsidio) / sum(valor_linha) END AS subsidy_share,
      CASE WHEN sum(total_validacoes) <> 0 THEN sum(valor_transacao) / sum(total_validacoes) END AS value_per_tap
    FROM facts GROUP BY 1, 2"""
)
MONTH_OVER_MONTH_CHANGE = _over_monthly(
    """, s AS (SELECT data_referencia, modal, CAST(sum(total_validacoes) AS DOUBLE) AS total_validacoes FROM facts GROUP BY 1, 2)
    SELECT data_referencia, modal, total_validacoes,
      lag(total_validacoes) OVER (PARTITION BY modal ORDER BY data_referencia) AS prev_total,
      total_validacoes - lag(total_validacoes) OVER (PARTITION BY modal ORDER BY data_referencia) AS change,
      CASE WHEN lag(total_validacoes) OVER (PARTITION BY modal ORDER BY data_referencia) <> 0
           THEN total_validacoes / lag(total_validacoes) OVER (PARTITION BY modal ORDER BY data_referencia) END AS ratio
    FROM s"""
).replace(") , s AS", "), s AS")
FACT_COUNTS = f"""
SELECT 'monthly' AS "table", count(*) AS rows, count(*) = 0 AS empty FROM ({MONTHLY_FACTS})
UNION ALL
SELECT 'hourly', count(*), count(*) = 0 FROM ({HOURLY_FACTS})
"""
ORDERED_FREQUENCIES = f"""
SELECT 'modal' AS report, CAST(row_number() OVER (ORDER BY total_validacoes DESC, modal) AS INTEGER) AS position,
  modal AS label, CAST(NULL AS INTEGER) AS hora_dia, total_validacoes
FROM (SELECT modal, CAST(sum(total_validacoes) AS DOUBLE) AS total_validacoes FROM ({MONTHLY_FACTS}) GROUP BY 1)
UNION ALL
SELECT 'hour', CAST(row_number() OVER (ORDER BY hora_dia) AS INTEGER), CAST(NULL AS VARCHAR), hora_dia, total_validacoes
FROM (SELECT hora_dia, CAST(sum(total_validacoes) AS DOUBLE) AS total_validacoes FROM ({HOURLY_FACTS}) GROUP BY 1)
"""

OLS_FIT = _over_hourly(
    """SELECT 'hora_dia' AS variavel_x, coalesce(regr_slope(total_validacoes, hora_dia), 0.0) AS coef_angular,
      CASE WHEN regr_slope(total_validacoes, hora_dia) IS NULL OR isnan(regr_slope(total_validacoes, hora_dia))
           THEN avg(total_validacoes) ELSE regr_intercept(total_validacoes, hora_dia) END AS intercepto,
      count(*) AS n
    FROM facts WHERE hora_dia IS NOT NULL AND total_validacoes IS NOT NULL"""
)

HOLDOUT_METRICS = _over_hourly(
    """, split AS (SELECT hora_dia, total_validacoes, day(data_referencia) >= 24 AS is_test FROM facts WHERE hora_dia IS NOT NULL),
    model AS (
      SELECT CASE WHEN var_pop(hora_dia) = 0 THEN 0.0 ELSE regr_slope(total_validacoes, hora_dia) END AS b,
             CASE WHEN var_pop(hora_dia) = 0 THEN avg(total_validacoes) ELSE regr_intercept(total_validacoes, hora_dia) END AS a
      FROM split WHERE NOT is_test),
    scored AS (
      SELECT count(*) AS n_test, sum(power(total_validacoes - (a + b * hora_dia), 2)) AS sse,
        avg(abs(total_validacoes - (a + b * hora_dia))) AS mae, var_pop(total_validacoes) * count(*) AS sst,
        min(total_validacoes) AS y_min, max(total_validacoes) AS y_max
      FROM split, model WHERE is_test)
    SELECT 'hora_dia' AS variavel_x, b AS coef_angular, a AS intercepto,
      CASE WHEN n_test < 2 THEN NULL WHEN y_min = y_max THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - sse / sst END AS r2_teste,
      mae AS mae_teste, (SELECT count(*) FROM split) AS n_observacoes
    FROM scored, model"""
).replace(") , split AS", "), split AS")

FILE_MANIFEST = """
SELECT source_path AS path, file_name, size_bytes,
  CAST(row_number() OVER (ORDER BY lower(file_name), source_path) AS INTEGER) AS position
FROM landing_files WHERE ends_with(lower(file_name), '.csv') AND size_bytes > 0
"""

CLASSIFY_FILES = """
SELECT source_path AS path,
  CASE WHEN contains(lower(file_name), 'consolidadobe') AND NOT contains(lower(file_name), 'publico') THEN 'monthly'
       WHEN contains(lower(file_name), 'transacao_be_publico') THEN 'daily' ELSE 'other' END AS kind
FROM landing_files WHERE ends_with(lower(file_name), '.csv') AND size_bytes > 0
"""

DEDUPE_FILES = """
SELECT lower(file_name) AS name_lower,
  min_by(source_path, (CASE WHEN starts_with(source_path, 'consolidado/') THEN 0 ELSE 1 END, source_path)) AS path
FROM landing_files
WHERE contains(lower(file_name), 'consolidadobe') AND NOT contains(lower(file_name), 'publico')
  AND ends_with(lower(file_name), '.csv') AND size_bytes > 0
GROUP BY 1
"""

FILE_PERIODS = """
SELECT source_path AS path, file_name, size_bytes,
  CASE WHEN regexp_matches(lower(file_name), 'consolidadobe_([0-9]{4})_([0-9]{2})([_.]|$)')
            AND try_strptime(regexp_extract(lower(file_name), 'consolidadobe_([0-9]{4})_([0-9]{2})([_.]|$)', 1)
                 || regexp_extract(lower(file_name), 'consolidadobe_([0-9]{4})_([0-9]{2})([_.]|$)', 2), '%Y%m') IS NOT NULL
       THEN 'monthly'
       WHEN regexp_matches(lower(file_name), 'transacao_be_publico_([0-9]{4}_[0-9]{2}_[0-9]{2})([_.]|$)')
            AND try_strptime(regexp_extract(lower(file_name), 'transacao_be_publico_([0-9]{4}_[0-9]{2}_[0-9]{2})([_.]|$)', 1), '%Y_%m_%d') IS NOT NULL
       THEN 'daily' END AS kind,
  CAST(CASE WHEN regexp_matches(lower(file_name), 'consolidadobe_([0-9]{4})_([0-9]{2})([_.]|$)')
            AND try_strptime(regexp_extract(lower(file_name), 'consolidadobe_([0-9]{4})_([0-9]{2})([_.]|$)', 1)
                 || regexp_extract(lower(file_name), 'consolidadobe_([0-9]{4})_([0-9]{2})([_.]|$)', 2), '%Y%m') IS NOT NULL
       THEN try_strptime(regexp_extract(lower(file_name), 'consolidadobe_([0-9]{4})_([0-9]{2})([_.]|$)', 1)
                 || regexp_extract(lower(file_name), 'consolidadobe_([0-9]{4})_([0-9]{2})([_.]|$)', 2), '%Y%m')
       ELSE try_strptime(regexp_extract(lower(file_name), 'transacao_be_publico_([0-9]{4}_[0-9]{2}_[0-9]{2})([_.]|$)', 1), '%Y_%m_%d')
  END AS DATE) AS period
FROM landing_files
"""

WANTED_PERIODS = """
SELECT 'monthly' AS kind, CAST(d AS DATE) AS period FROM range(DATE '2025-01-01', DATE '2025-07-01', INTERVAL 1 MONTH) t(d)
UNION ALL
SELECT 'daily', CAST(d AS DATE) FROM range(DATE '2025-05-01', DATE '2025-07-01', INTERVAL 1 DAY) t(d)
"""

SELECT_PERIODS = f"""
SELECT kind, period, min(path) AS path FROM ({FILE_PERIODS}) p
WHERE kind IS NOT NULL AND (kind, period) IN (SELECT (kind, period) FROM ({WANTED_PERIODS}))
GROUP BY 1, 2
"""

MISSING_PERIODS = f"""
SELECT kind, period FROM ({WANTED_PERIODS}) w
WHERE NOT EXISTS (SELECT 1 FROM ({SELECT_PERIODS}) s WHERE s.kind = w.kind AND s.period = w.period)
"""

INCREMENTAL_FILES = f"""
WITH p AS (SELECT * FROM ({FILE_PERIODS}) WHERE kind IS NOT NULL),
loaded AS (SELECT DISTINCT kind, period FROM p WHERE path IN (SELECT source_path FROM ingest_log WHERE status = 'ok'))
SELECT path, kind, period FROM p
WHERE ends_with(lower(file_name), '.csv') AND size_bytes > 0
  AND NOT EXISTS (SELECT 1 FROM loaded l WHERE l.kind = p.kind AND l.period = p.period)
"""

LOG_ENTRIES = "SELECT DISTINCT * FROM ingest_log"

LATEST_ATTEMPTS = f"""
SELECT source_path, max(attempt) AS attempt, count(DISTINCT attempt) AS attempts
FROM ({LOG_ENTRIES}) GROUP BY source_path
"""

CURRENT_LOAD_STATUS = f"""
SELECT e.source_path, e.attempt, l.attempts, e.status, e.started_at, e.finished_at, e.rows_read
FROM ({LOG_ENTRIES}) e JOIN ({LATEST_ATTEMPTS}) l USING (source_path, attempt)
"""

STALE_RUNNING_LOADS = f"""
WITH e AS ({LOG_ENTRIES}),
clock AS (SELECT max(greatest(started_at, coalesce(finished_at, started_at))) AS as_of FROM e)
SELECT source_path, attempt, started_at,
  (epoch_us(as_of) - epoch_us(started_at)) / 3600000000.0 AS hours_running,
  EXISTS (SELECT 1 FROM e e2 WHERE e2.source_path = e.source_path AND e2.attempt > e.attempt) AS superseded
FROM e, clock
WHERE status = 'running' AND started_at < as_of - INTERVAL 6 HOUR
"""

LOAD_ATTEMPT_STATS = f"""
SELECT CAST(started_at AS DATE) AS day, count(*) AS attempts,
  count(*) FILTER (WHERE status = 'ok') AS ok, count(*) FILTER (WHERE status = 'failed') AS failed,
  count(*) FILTER (WHERE status = 'running') AS running, count(DISTINCT source_path) AS files,
  avg((epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0) AS mean_seconds
FROM ({LOG_ENTRIES}) GROUP BY 1
"""

ROW_COUNT_RECONCILIATION = f"""
WITH ok AS (SELECT source_path, rows_read FROM ({CURRENT_LOAD_STATUS}) WHERE status = 'ok'),
found AS (
  SELECT source_path, sum(n) AS n FROM (
    SELECT source_path, count(DISTINCT line_no) AS n FROM tap_records GROUP BY 1
    UNION ALL SELECT source_path, count(DISTINCT line_no) FROM monthly_records GROUP BY 1
  ) GROUP BY 1
)
SELECT source_path, rows_read, CAST(coalesce(n, 0) AS BIGINT) AS rows_found,
  CAST(coalesce(n, 0) AS BIGINT) - rows_read AS diff, CAST(coalesce(n, 0) AS BIGINT) - rows_read = 0 AS matches
FROM ok LEFT JOIN found USING (source_path)
"""

RESUME_INTERRUPTED_LOADS = f"""
SELECT source_path, attempt, status, started_at, attempt + 1 AS next_attempt
FROM ({CURRENT_LOAD_STATUS}) WHERE status IN ('running', 'failed')
"""

_NAME_DAY = "try_strptime(regexp_extract(lower({0}), 'transacao_be_publico_([0-9]{{4}}_[0-9]{{2}}_[0-9]{{2}})', 1), '%Y_%m_%d')"

LANDING_DELAY_BY_FILE = f"""
WITH daily AS (
  SELECT source_path, CAST({_NAME_DAY.format('file_name')} AS DATE) AS file_day, modified_at
  FROM landing_files
  WHERE contains(lower(file_name), 'transacao_be_publico') AND ends_with(lower(file_name), '.csv')
),
first AS (SELECT source_path, min(loaded_at) AS first_loaded_at FROM tap_records GROUP BY 1)
SELECT source_path, file_day, modified_at, first_loaded_at,
  (epoch_us(first_loaded_at) - epoch_us(CAST(file_day + 1 AS TIMESTAMP))) / 3600000000.0 AS delay_hours,
  (epoch_us(first_loaded_at) - epoch_us(CAST(file_day + 1 AS TIMESTAMP))) / 3600000000.0 > 48 AS late
FROM daily LEFT JOIN first USING (source_path) WHERE file_day IS NOT NULL
"""

LATE_TAP_REPORT = f"""
WITH lines AS (
  SELECT DISTINCT source_path, line_no,
    CAST({_NAME_DAY.format("regexp_extract(source_path, '[^/]*$', 0)")} AS DATE) AS file_day,
    coalesce(CAST({_ts('data_hora')} AS DATE), CAST({_ts('data')} AS DATE)) AS d
  FROM tap_records
)
SELECT source_path, file_day, count(*) AS lines, count(d) AS dated,
  count(*) FILTER (WHERE d < file_day) AS late_lines,
  CAST(max(file_day - d) FILTER (WHERE d < file_day) AS INTEGER) AS max_lag_days,
  count(*) FILTER (WHERE d > file_day) AS later_lines
FROM lines WHERE file_day IS NOT NULL GROUP BY 1, 2
"""

TOP_LINES_BY_TAPS = """
WITH per AS (
  SELECT linha, count(*) AS lines
  FROM (SELECT DISTINCT source_path, line_no, linha FROM tap_records WHERE linha IS NOT NULL) GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, linha) AS INTEGER) AS rank, linha, lines,
  lines / (SELECT sum(lines) FROM per) AS share
FROM per ORDER BY lines DESC, linha LIMIT 20
"""

HEAD_PER_FILE = f"""
SELECT source_path, line_no FROM (
  SELECT source_path, line_no, row_number() OVER (PARTITION BY source_path ORDER BY line_no) AS r
  FROM (SELECT DISTINCT source_path, line_no FROM tap_records WHERE source_path IN ({DAILY_PATHS}))
) WHERE r <= 300000
"""

QUARANTINE_TAP_ROWS = f"""
SELECT source_path, line_no,
  CASE WHEN data_referencia IS NULL THEN 'no_date' WHEN hora_dia IS NULL THEN 'no_hour'
       WHEN {_num_text('qtd')} IS NOT NULL AND {_num('qtd')} IS NULL THEN 'bad_quantity'
       WHEN {_num('qtd')} < 0 THEN 'negative_quantity' END AS reason,
  coalesce(data_hora, '') || '|' || coalesce(data, '') || '|' || coalesce(hora, '') || '|' || coalesce(qtd, '') AS raw
FROM ({LINES_RESOLVED})
WHERE data_referencia IS NULL OR hora_dia IS NULL
   OR ({_num_text('qtd')} IS NOT NULL AND {_num('qtd')} IS NULL) OR {_num('qtd')} < 0
"""

REDELIVERED_FILES = """
WITH daily AS (
  SELECT source_path, lower(file_name) AS file_name FROM landing_files
  WHERE contains(lower(file_name), 'transacao_be_publico') AND ends_with(lower(file_name), '.csv')
),
groups AS (SELECT file_name, count(DISTINCT source_path) AS copies FROM daily GROUP BY 1 HAVING count(DISTINCT source_path) >= 2),
rows AS (
  SELECT DISTINCT d.file_name, t.source_path, t.line_no, t.data, t.hora, t.data_hora, t.operadora, t.linha, t.qtd, t.cartao
  FROM tap_records t JOIN daily d USING (source_path) WHERE d.file_name IN (SELECT file_name FROM groups)
),
held AS (
  SELECT file_name, count(DISTINCT source_path) AS held_by FROM rows
  GROUP BY file_name, line_no, data, hora, data_hora, operadora, linha, qtd, cartao
),
most AS (SELECT file_name, max(n) AS lines FROM (SELECT file_name, source_path, count(DISTINCT line_no) AS n FROM rows GROUP BY 1, 2) GROUP BY 1)
SELECT g.file_name, g.copies,
  coalesce((SELECT bool_and(h.held_by = g.copies) FROM held h WHERE h.file_name = g.file_name), true) AS same_lines,
  CAST(coalesce(m.lines, 0) AS BIGINT) AS lines
FROM groups g LEFT JOIN most m USING (file_name)
"""

VALIDATE_FILES = f"""
WITH kinds AS ({CLASSIFY_FILES}),
m AS (
  SELECT source_path AS path,
    count(*) FILTER (WHERE {_bad('qtd_transacoes')}) + count(*) FILTER (WHERE {_bad('vl_transacao')})
      + count(*) FILTER (WHERE {_bad('vl_linha')}) + count(*) FILTER (WHERE {_bad('vl_subsidio')}) AS m_bad,
    bool_or(modal_operadora IS NOT NULL) AS has_modal, bool_or(qtd_transacoes IS NOT NULL) AS has_quantity,
    bool_or(ano IS NOT NULL) AS has_year, bool_or(mes IS NOT NULL) AS has_month
  FROM (SELECT DISTINCT source_path, line_no, modal_operadora, qtd_transacoes, ano, mes, vl_transacao, vl_linha, vl_subsidio
        FROM monthly_records) GROUP BY 1
),
d AS (
  SELECT source_path AS path, count(*) FILTER (WHERE {_bad('qtd')}) AS d_bad
  FROM (SELECT DISTINCT source_path, line_no, qtd FROM tap_records) GROUP BY 1
),
j AS (
  SELECT k.path, k.kind,
    CAST(coalesce(CASE WHEN k.kind = 'monthly' THEN m.m_bad ELSE d.d_bad END, 0) AS BIGINT) AS bad_values,
    CASE WHEN k.kind = 'monthly' THEN list_filter([
      CASE WHEN NOT coalesce(has_modal, false) THEN 'modal' END,
      CASE WHEN NOT coalesce(has_month, false) THEN 'month' END,
      CASE WHEN NOT coalesce(has_quantity, false) THEN 'quantity' END,
      CASE WHEN NOT coalesce(has_year, false) THEN 'year' END], lambda x: x IS NOT NULL)
    ELSE CAST([] AS VARCHAR[]) END AS missing_roles,
    CASE WHEN k.kind = 'monthly' THEN 'fail' ELSE 'skip' END AS action
  FROM kinds k LEFT JOIN m USING (path) LEFT JOIN d USING (path)
  WHERE k.kind IN ('monthly', 'daily')
)
SELECT * FROM j WHERE bad_values > 0 OR len(missing_roles) > 0
"""

OPERATOR_PRESENCE = _over_monthly(
    """, present AS (SELECT DISTINCT modal, data_referencia FROM facts),
    span AS (SELECT DISTINCT data_referencia FROM facts),
    r AS (SELECT modal, min(data_referencia) AS first_month, max(data_referencia) AS last_month,
                 count(DISTINCT data_referencia) AS months FROM facts GROUP BY modal)
    SELECT modal, first_month, last_month, months,
      coalesce((SELECT list(s.data_referencia ORDER BY s.data_referencia) FROM span s
                WHERE s.data_referencia BETWEEN r.first_month AND r.last_month
                  AND NOT EXISTS (SELECT 1 FROM present p WHERE p.modal = r.modal AND p.data_referencia = s.data_referencia)),
               CAST([] AS DATE[])) AS missing
    FROM r"""
).replace(") , present AS", "), present AS")

MODAL_FREQUENCIES = _over_monthly(
    """SELECT CAST(row_number() OVER (ORDER BY sum(total_validacoes) DESC, modal) AS INTEGER) AS position,
      modal, CAST(sum(total_validacoes) AS DOUBLE) AS total_validacoes FROM facts GROUP BY modal"""
)

FACT_COUNTS_BY_TABLE = f"""
SELECT 'monthly' AS "table", (SELECT count(*) FROM ({MONTHLY_FACTS})) AS rows
UNION ALL SELECT 'hourly', (SELECT count(*) FROM ({HOURLY_FACTS}))
"""

STREAM_DEDUP_TAPS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT t.*, row_number() OVER (PARTITION BY source_path, line_no ORDER BY loaded_at) AS rn FROM tap_records t
) WHERE rn = 1
"""

STREAM_FILE_ARRIVALS = """
SELECT source_path, count(*) AS rows_landed, count(DISTINCT line_no) AS lines,
  count(*) - count(DISTINCT line_no) AS repeated_rows, max(line_no) AS max_line_no,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM tap_records GROUP BY source_path
"""

INCREMENTAL_LOAD = f"""
WITH ok AS (SELECT DISTINCT source_path FROM ingest_log WHERE status = 'ok'),
cand AS (
  SELECT source_path, 'daily' AS kind FROM ({DAILY_PATHS})
  UNION ALL SELECT source_path, 'monthly' FROM ({MONTHLY_PATHS})
),
lines AS (
  SELECT source_path, count(DISTINCT line_no) AS n FROM (
    SELECT source_path, line_no FROM tap_records UNION ALL SELECT source_path, line_no FROM monthly_records
  ) GROUP BY 1
)
SELECT c.source_path, c.kind, coalesce(l.n, 0) AS rows
FROM cand c LEFT JOIN lines l USING (source_path)
WHERE c.source_path NOT IN (SELECT source_path FROM ok)
"""

STREAM_HOURLY_FACTS_WATERMARKED = f"""
WITH l AS (
  SELECT r.data_referencia, r.hora_dia, lower({_strip('r.modal')}) AS modal, r.quantity,
    r.data_referencia + r.hora_dia * INTERVAL 1 HOUR AS event,
    (SELECT min(t.loaded_at) FROM tap_records t WHERE t.source_path = r.source_path AND t.line_no = r.line_no) AS loaded_at
  FROM ({LINES_RESOLVED}) r
  WHERE NOT r.f_bad AND r.data_referencia IS NOT NULL AND r.hora_dia IS NOT NULL
),
inst AS (SELECT loaded_at, max(event) AS m FROM l GROUP BY 1),
marks AS (
  SELECT loaded_at, max(m) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 48 HOUR AS watermark
  FROM inst
),
scored AS (SELECT l.*, coalesce(l.event < m.watermark, false) AS late FROM l JOIN marks m USING (loaded_at))
SELECT data_referencia, hora_dia, modal,
  CAST(coalesce(sum(quantity) FILTER (WHERE NOT late), 0) AS DOUBLE) AS total_validacoes,
  count(*) FILTER (WHERE late) AS late_rows
FROM scored GROUP BY 1, 2, 3
"""

DESCRIBE_VOLUME = f"""
SELECT 'monthly' AS "table", * FROM ({DESCRIBE_MONTHLY_VOLUME})
UNION ALL SELECT 'hourly', * FROM ({DESCRIBE_HOURLY_VOLUME})
"""


def _folded(c: str) -> str:
    return f"trim(regexp_replace(lower(strip_accents({c})), '{WHITESPACE}+', ' ', 'g'))"


CARD_TAPS = f"""
WITH fields AS ({LINE_FIELDS}),
roles AS (SELECT source_path, bool_or(data IS NOT NULL) AS f_data, bool_or(operadora IS NOT NULL) AS f_op FROM fields GROUP BY 1)
SELECT cartao, CASE WHEN f_data THEN ts_d ELSE ts_t END AS tapped, linha,
  {_folded("coalesce(op, CASE WHEN f_op THEN 'nan' ELSE 'nao_informado' END)")} AS modal
FROM fields JOIN roles USING (source_path)
WHERE {_strip('cartao')} <> '' AND tapped IS NOT NULL
"""

MODAL_TRANSFERS = f"""
WITH moves AS (
  SELECT cartao, modal AS from_modal, lead(modal) OVER w AS to_modal, epoch(lead(tapped) OVER w - tapped) / 60 AS gap
  FROM (SELECT DISTINCT cartao, tapped, modal FROM ({CARD_TAPS})) WINDOW w AS (PARTITION BY cartao ORDER BY tapped, modal))
SELECT from_modal, to_modal, count(*) AS transfers, count(DISTINCT cartao) AS cards, avg(gap) AS mean_minutes
FROM moves WHERE gap <= 120 GROUP BY 1, 2
"""

LINE_ORIGIN_DESTINATION = f"""
WITH trips AS (
  SELECT cartao, linha AS from_linha,
    CASE WHEN count(*) OVER d > 1 THEN coalesce(lead(linha) OVER w, first_value(linha) OVER w) END AS to_linha
  FROM (SELECT DISTINCT cartao, tapped, linha FROM ({CARD_TAPS}) WHERE {_strip('linha')} <> '')
  WINDOW w AS (PARTITION BY cartao, CAST(tapped AS DATE) ORDER BY tapped, linha), d AS (PARTITION BY cartao, CAST(tapped AS DATE)))
SELECT from_linha, to_linha, count(*) AS trips, count(DISTINCT cartao) AS cards FROM trips GROUP BY 1, 2
"""

WEEKLY_CARD_RETENTION = f"""
WITH weeks AS (SELECT DISTINCT cartao, CAST(date_trunc('week', tapped) AS DATE) AS week FROM ({CARD_TAPS})),
cohorts AS (SELECT cartao, min(week) AS cohort_week FROM weeks GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_cards FROM cohorts GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_after, count(*) AS cards, cohort_cards, count(*) / cohort_cards AS share
FROM weeks JOIN cohorts USING (cartao) JOIN sizes USING (cohort_week) GROUP BY 1, 2, 4
"""

UNUSUAL_DAYS = f"""
WITH facts AS ({HOURLY_FACTS_MERGED}),
calendar AS (SELECT CAST(unnest(generate_series(min(data_referencia), max(data_referencia), INTERVAL 1 DAY)) AS DATE) AS d FROM facts),
days AS (
  SELECT d, m.modal, coalesce(sum(total_validacoes), 0) AS total
  FROM calendar CROSS JOIN (SELECT DISTINCT modal FROM facts) m LEFT JOIN facts f ON f.modal = m.modal AND data_referencia = d GROUP BY 1, 2),
typed AS (
  SELECT a.d, a.modal, any_value(a.total) AS total, quantile_cont(b.total, 0.5) AS typical
  FROM days a JOIN days b ON a.modal = b.modal AND a.d <> b.d AND isodow(a.d) = isodow(b.d) GROUP BY 1, 2)
SELECT d AS data_referencia, modal, CAST(total AS DOUBLE) AS total_validacoes, typical, total / typical AS ratio
FROM typed WHERE typical > 0 AND (total / typical <= 0.5 OR total / typical >= 2)
"""

MAP_MONTHLY_LABELS = f"""
WITH modes AS (SELECT DISTINCT {_folded('modal')} AS m FROM ({HOURLY_FACTS}) WHERE {_folded('modal')} NOT IN ('', 'nan', 'nao_informado')),
labels AS (SELECT DISTINCT modal FROM ({MONTHLY_FACTS}))
SELECT modal, arg_max(m, length(m)) AS modal_diario
FROM labels LEFT JOIN modes ON {_folded('modal')} = m OR starts_with({_folded('modal')}, m || ' ') GROUP BY 1
"""


def _per_tap(c: str) -> str:
    return f"sum({c}) / nullif(sum(total_validacoes) FILTER ({c} IS NOT NULL), 0) AS {c}"


HOURLY_REVENUE = f"""
WITH taps AS (SELECT data_referencia, hora_dia, {_folded('modal')} AS m, CAST(sum(total_validacoes) AS DOUBLE) AS total_validacoes FROM ({HOURLY_FACTS}) GROUP BY 1, 2, 3),
rates AS (
  SELECT data_referencia AS month, modal_diario AS m, {_per_tap('valor_transacao')}, {_per_tap('valor_linha')}, {_per_tap('valor_subsidio')}
  FROM ({MONTHLY_FACTS}) JOIN ({MAP_MONTHLY_LABELS}) USING (modal) WHERE modal_diario IS NOT NULL GROUP BY 1, 2)
SELECT data_referencia, hora_dia, taps.m AS modal, total_validacoes, total_validacoes * valor_transacao AS valor_transacao,
  total_validacoes * valor_linha AS valor_linha, total_validacoes * valor_subsidio AS valor_subsidio
FROM taps LEFT JOIN rates ON rates.m = taps.m AND month = date_trunc('month', data_referencia)
"""
