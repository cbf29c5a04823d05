"""Ingestion of raw settlement lines into a typed table, with a quarantine for invalid lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.csv_records import (
    amount_field,
    parse_csv_fields,
    text_field,
    timestamp_field,
)
from tillhouse.functions.evaluation import evaluate_once
from tillhouse.functions.events import received_date
from tillhouse.runtime.scratch import new_scratch_path
from tillhouse.session import run_concurrently
from tillhouse.sources.dated import DatedTable
from tillhouse.sources.tables import read_table

# Record fields in CSV order: (name, parser, error status if the parser returns null).
RECORD_FIELDS = (
    ("payment_ref", text_field, "bad_ref"),
    ("order_ref", text_field, "bad_ref"),
    ("paid_ts", timestamp_field, "bad_time"),
    ("amount", amount_field, "bad_amount"),
    ("memo", text_field, None),
)
_FIELD_NAMES = [name for name, _, _ in RECORD_FIELDS]
_PAYMENTS_SCHEMA = (
    "line_id bigint, payment_ref string, order_ref string, paid_ts timestamp_ntz, "
    "amount decimal(12,2), memo string, received_date date"
)
_QUARANTINE_SCHEMA = "line_id bigint, file_name string, raw_line string, status string, received_date date"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into typed columns and add a ``status``: 'ok' or the first error."""
    fields = F.col("_fields")
    status = F.when(fields.isNull(), "bad_shape")
    for name, _, error_status in RECORD_FIELDS:
        if error_status:
            status = status.when(F.col(name).isNull(), error_status)
    return (
        lines.withColumn(
            "_fields",
            evaluate_once(parse_csv_fields(F.col("raw_line"), len(RECORD_FIELDS))),
        )
        .withColumns(
            {
                name: parser(fields[index])
                for index, (name, parser, _) in enumerate(RECORD_FIELDS)
            }
        )
        .withColumn("status", status.otherwise("ok"))
        .drop("_fields")
    )


class PaymentStore:
    """The ``payments`` and ``quarantine`` tables in ``base_dir``, partitioned by received date."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.payments = DatedTable(
            spark, f"{base_dir}/payments", _PAYMENTS_SCHEMA, "received_date"
        )
        self.quarantine = DatedTable(
            spark, f"{base_dir}/quarantine", _QUARANTINE_SCHEMA, "received_date"
        )

    def load(self, lines: DataFrame) -> None:
        """Append each line to ``payments`` or ``quarantine``, skipping lines already loaded."""
        dated_lines = lines.select("*", received_date())
        dates = self.payments.dates_in(dated_lines)
        parsed_lines = parse_lines(dated_lines)
        is_valid = F.col("status") == "ok"
        valid_lines = parsed_lines.filter(is_valid).select(
            "line_id", *_FIELD_NAMES, "received_date"
        )
        invalid_lines = parsed_lines.filter(~is_valid).drop(
            *_FIELD_NAMES, "received_ts"
        )
        run_concurrently(
            lines.sparkSession,
            [
                partial(self.payments.append_new, valid_lines, "line_id", dates),
                partial(self.quarantine.append_new, invalid_lines, "line_id", dates),
            ],
        )

    def outcomes(self) -> DataFrame:
        """Return the status of every loaded line, with parsed fields for valid lines."""
        valid_lines = self.payments.read().withColumn("status", F.lit("ok"))
        all_lines = valid_lines.unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return all_lines.select("line_id", "status", *_FIELD_NAMES)


def payment_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load settlement lines into a typed table, quarantine invalid ones, and return outcomes."""
    store = PaymentStore(spark, output_dir or new_scratch_path(spark, "payments"))
    store.load(read_table(spark, data_dir, "payment_lines"))
    return store.outcomes()
