"""Canonical column names, raw table schemas and the fixed lookup values of the domain."""

from __future__ import annotations

from pyspark.sql import types as T

# Canonical fact columns; they are also the headers of the written reports.
DATE = "data_referencia"
HOUR = "hora_dia"
MODAL = "modal"
TOTAL = "total_validacoes"
VALUE = "valor_transacao"
LINE_VALUE = "valor_linha"
SUBSIDY = "valor_subsidio"
MONTH = "mes_referencia"

HOURLY_COLUMNS = [DATE, HOUR, MODAL, TOTAL]
MONTHLY_COLUMNS = [MODAL, TOTAL, MONTH, DATE, VALUE, LINE_VALUE, SUBSIDY, HOUR]

# Labels given to taps whose mode is blank, or whose file has no mode field at all.
BLANK_MODAL = "nan"
NO_MODAL = "nao_informado"

# Portuguese month abbreviations, January to December, as the month parser looks them up.
MONTH_ABBREVIATIONS = ["jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez"]

# Accented letters folded to plain ones before a month name is looked up.
PORTUGUESE_ACCENTS = "áàâãéêíóôõúüç"
PORTUGUESE_PLAIN = "aaaaeeiooouuc"

# Name fragments that tell a monthly summary file and a daily tap file apart.
MONTHLY_NAME_MARK = "consolidadobe"
DAILY_NAME_MARK = "transacao_be_publico"
NOT_MONTHLY_MARK = "publico"
MONTHLY_FOLDER = "consolidado/"

# Header aliases per role, in priority order (monthly summaries).
MONTHLY_ALIASES = {
    "modal": ["modal_operadora", "modal"],
    "quantity": ["qtd_transacoes", "qtd", "quantidade"],
    "year": ["ano"],
    "month": ["mes"],
    "value": ["vl_transacao", "valor_transacao"],
    "line_value": ["vl_linha"],
    "subsidy": ["vl_subsidio", "subsidio"],
}

# Header aliases per role, in priority order (daily tap files).
DAILY_ALIASES = {
    "date": ["data_da_transacao", "data_do_processamento", "data", "data_transacao", "data_referencia", "dt_transacao"],
    "hour": ["hora", "hora_dia", "hora_transacao", "faixa_horaria", "faixa_horaria_origem"],
    "modal": ["operadora", "sindicato", "modal_operadora", "modal", "descricao_da_aplicacao", "linha"],
    "quantity": ["qtd", "quantidade", "qtd_transacoes"],
    "datetime": ["data_hora", "datetime", "timestamp"],
}

TAP_RECORDS = T.StructType(
    [
        T.StructField("source_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("data", T.StringType()),
        T.StructField("hora", T.StringType()),
        T.StructField("data_hora", T.StringType()),
        T.StructField("operadora", T.StringType()),
        T.StructField("linha", T.StringType()),
        T.StructField("qtd", T.StringType()),
        T.StructField("cartao", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

MONTHLY_RECORDS = T.StructType(
    [
        T.StructField("source_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("ano", T.StringType()),
        T.StructField("mes", T.StringType()),
        T.StructField("modal_operadora", T.StringType()),
        T.StructField("qtd_transacoes", T.StringType()),
        T.StructField("vl_transacao", T.StringType()),
        T.StructField("vl_linha", T.StringType()),
        T.StructField("vl_subsidio", T.StringType()),
    ]
)

LANDING_FILES = T.StructType(
    [
        T.StructField("source_path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("head_bytes", T.BinaryType()),
    ]
)

INGEST_LOG = T.StructType(
    [
        T.StructField("source_path", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)

HOURLY_FACTS = T.StructType(
    [
        T.StructField(DATE, T.DateType()),
        T.StructField(HOUR, T.IntegerType()),
        T.StructField(MODAL, T.StringType()),
        T.StructField(TOTAL, T.DoubleType()),
    ]
)

MONTHLY_FACTS = T.StructType(
    [
        T.StructField(MODAL, T.StringType()),
        T.StructField(TOTAL, T.DoubleType()),
        T.StructField(MONTH, T.IntegerType()),
        T.StructField(DATE, T.DateType()),
        T.StructField(VALUE, T.DoubleType()),
        T.StructField(LINE_VALUE, T.DoubleType()),
        T.StructField(SUBSIDY, T.DoubleType()),
        T.StructField(HOUR, T.IntegerType()),
    ]
)
