"""Jobs for a ledger with a composite key whose copy comes in numbered deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from parity import workdir
from parity.functions.render import KEY_ESCAPES, KEY_SEP, NULL_TOKEN, escape_report_text, value_text
from parity.operators import compare as cmp
from parity.operators.recovery import recover_keys
from parity.operators.schema import table_gates
from parity.operators.slices import defect_slices
from parity.plans.workspace import TableId
from parity.sinks.deliveries import merge_deliveries
from parity.sources.tables import read_table
from parity.streaming.deliveries import delivery_figures, verify_deliveries

SOURCE, COPY, CATALOG = "ledger_src", "ledger_dst", "ledger_catalog"
TABLE = TableId("198.51.100.23", "core", "ledger_entry")
KEYS = ["account_id", "currency", "entry_no"]
DELIVERY = "delivery_no"
# Micro-batches that deliveries already there are taken in; each one reads the source once.
MOST_BATCHES = 12


def compare_composite_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every key of the ledger; the catalog's key positions say what the key is.

    Without key positions whole rows are keys.  ``key_text`` joins the key's values by TAB.
    """
    src, dst = read_table(spark, folder, SOURCE), read_table(spark, folder, COPY)
    named = (F.col("instance_name") == TABLE.instance) & (F.col("schema_name") == TABLE.schema) & (F.col("table_name") == TABLE.table)
    entry = table_gates(read_table(spark, folder, CATALOG).where(named)).first()
    keys = [src.columns[p - 1] for p in entry["key_positions"]] if entry else []
    keys = keys or src.columns
    compared = cmp.compare_rows(src, dst, keys, cmp.value_columns(src, keys) or keys[:1])
    text = lambda k: F.coalesce(escape_report_text(value_text(F.col(k), src.schema[k].dataType), KEY_ESCAPES), F.lit(NULL_TOKEN))
    return compared.select(F.concat_ws(KEY_SEP, *map(text, keys)).alias("key_text"), "status", "src_n", "dst_n")


def recover_damaged_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger key that copy rows with an unknown key should have, by their content."""
    return recover_keys(read_table(spark, folder, SOURCE), read_table(spark, folder, COPY), KEYS)


def merge_ledger_deliveries(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The current ledger: the newest delivered row of each key, merged into what ``store`` holds."""
    return merge_deliveries(read_table(spark, folder, COPY), KEYS, DELIVERY, store or workdir.new_run_folder(spark, "current-ledger"))


def explain_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries, branches, currencies, states and months, or pairs of them, where the ledger's copy is far worse than elsewhere.

    A copy row is bad if the source has no equal row.
    """
    src, dst = read_table(spark, folder, SOURCE), read_table(spark, folder, COPY)
    row = F.struct(*src.columns)
    known = src.select(row.alias("row")).distinct().withColumn("known", F.lit(True))
    month = F.date_format("booked_at", "yyyy-MM").alias("month")
    copied = dst.select(row.alias("row"), DELIVERY, "branch", "currency", "status", month)
    judged = copied.join(known, "row", "left").withColumn("bad", F.col("known").isNull())
    return defect_slices(judged, [DELIVERY, "branch", "currency", "status", "month"], "bad")


def streaming_verify_deliveries(spark: SparkSession, folder: str, deliveries_at_once: int = 4) -> DataFrame:
    """Figures of each delivery of the ledger, read as a stream with one file per delivery.

    A micro-batch takes ``deliveries_at_once``, or more where very many wait.
    """
    out = workdir.new_run_folder(spark, "deliveries")
    copy = read_table(spark, folder, COPY)
    copy.repartition(DELIVERY).write.partitionBy(DELIVERY).parquet(f"{out}/arrived")
    waiting = len(workdir.list_subfolders(spark, f"{out}/arrived"))
    at_once = max(deliveries_at_once, -(-waiting // MOST_BATCHES))
    arriving = spark.readStream.schema(copy.schema).option("maxFilesPerTrigger", at_once).parquet(f"{out}/arrived")
    for query in verify_deliveries(read_table(spark, folder, SOURCE), arriving, KEYS, DELIVERY, out):
        query.awaitTermination()
    return delivery_figures(spark, out, DELIVERY)
