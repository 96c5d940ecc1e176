"""Sample verification: draw keys, register them, check them, store verdicts.

The sample register holds one row per registered key: the table identity,
the key values joined by TAB (``table_key_value``), the key column names
joined by TAB (``table_key_desc``), the registration time and the last
verdict (code, comment, check time).  Keys never pass through the driver:
they stay DataFrames and reach the big tables through semi-joins, broadcast
when the key set is counted under a bound, so the tables are filtered where
they are read instead of being shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from parity import workdir
from parity.functions.joins import restrict_to_keys, small_side
from parity.functions.keys import key_text
from parity.functions.render import KEY_SEP, report_row
from parity.functions.time import ntz
from parity.operators.compare import CHANGED, DEST_ONLY, MATCH, SOURCE_ONLY, compare, value_columns

# Verdict codes stored in the register, by comparison status.
VERDICT_CODES = {MATCH: 0, CHANGED: 1, SOURCE_ONLY: 2, DEST_ONLY: 3}

REGISTER_SCHEMA = (
    "instance_name string, schema_name string, table_name string, table_key_value string, "
    "table_key_desc string, insert_time timestamp_ntz, check_result int, check_result_comment string, "
    "check_time timestamp_ntz")
REGISTER_COLUMNS = ["instance_name", "schema_name", "table_name", "table_key_value", "table_key_desc",
                    "insert_time", "check_result", "check_result_comment", "check_time"]
INTEGER_TEXT = "^[+-]?[0-9]+\\z"


def is_table(instance: str, schema: str, table: str) -> Column:
    """Register rows of one table, names compared exactly."""
    return ((F.col("instance_name") == instance) & (F.col("schema_name") == schema)
            & (F.col("table_name") == table))


def _parse_value(text: Column, dtype: T.DataType) -> Column:
    text = F.trim(text)
    if isinstance(dtype, T.IntegralType):
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast(dtype))
    return text.try_cast(dtype)


def load_sample_keys(register: DataFrame, instance: str, schema: str, table: str,
                     key_schema: T.StructType) -> DataFrame:
    """Distinct typed keys registered for a table.

    ``table_key_desc`` must name exactly the key columns of ``key_schema``;
    each TAB-separated value, stripped of surrounding spaces, is cast to its
    column type.  Values that do not parse are dropped.
    """
    names = [f.name for f in key_schema.fields]
    values = F.split(F.col("table_key_value"), KEY_SEP, -1)
    rows = register.where(is_table(instance, schema, table) & (F.col("table_key_desc") == KEY_SEP.join(names)))
    rows = rows.where(F.size(values) == len(names))
    parsed = rows.select(*[_parse_value(F.get(values, i), f.dataType).alias(f.name)
                           for i, f in enumerate(key_schema.fields)])
    return parsed.dropna(how="any").distinct()


def filter_by_key_lists(df: DataFrame, sample_keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose every key column value is in that column's registered list.

    Each column is tested against its own list, so for composite keys
    combinations that were never registered also pass (a superset).
    """
    out = df
    for name in sample_keys.columns:
        out = out.join(small_side(sample_keys.select(name).distinct()), name, "left_semi")
    return out


def draw_sample(src: DataFrame, dst: DataFrame, keys: Sequence[str], n: int | None = None, seed: int = 42,
                fraction: float | None = None) -> DataFrame:
    """A repeatable exact-size sample of distinct non-NULL keys of both sides.

    Candidates are ordered by the hex MD5 of ``"<seed>:<key text>"``, then by
    key, and the first ``n`` kept; a larger ``n`` yields a superset.  With
    ``fraction`` instead of ``n``, ``n`` is ``floor(candidates * fraction)``.
    Candidates are counted per leading digits of the digest; whole groups are
    taken while they fit, and only the last group is sorted, so no task holds
    the whole sample.
    """
    keys = list(keys)
    cand = (src.select(*keys).unionByName(dst.select(*keys)).dropna(how="any").distinct())
    if n is None and fraction is None:
        raise ValueError("give the sample size n or a fraction")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_text([F.col(k) for k in keys])))
    cand = workdir.cut_lineage(cand.select(*keys, digest.alias("_digest")))
    lead = F.substring("_digest", 1, 4)
    # At most 16^4 groups.
    groups = cand.groupBy(lead.alias("lead")).count().orderBy("lead").collect()
    left = n if n is not None else int(sum(g["count"] for g in groups) * fraction)
    for group in groups:
        if group["count"] > left:
            rest = cand.where(lead == group["lead"]).orderBy("_digest", *keys).limit(left)
            return cand.where(lead < group["lead"]).unionByName(rest).select(*keys)
        left -= group["count"]
    return cand.select(*keys)


# Default side labels of stored verdict comments: the source database and the warehouse copy.
SOURCE_LABEL, COPY_LABEL = "mysql", "hive"


def verdict_comment(status: Column, src_text: Column, dst_text: Column,
                    source_label: str = SOURCE_LABEL, copy_label: str = COPY_LABEL) -> Column:
    """Readable verdict text; every line starts with a space."""
    return (F.when(status == MATCH, F.concat(F.lit(" matched\n record:"), src_text))
            .when(status == CHANGED, F.concat(F.lit(f" not matched\n {source_label}:"), src_text,
                                              F.lit(f"\n {copy_label}:"), dst_text))
            .when(status == SOURCE_ONLY, F.concat(F.lit(f" not found in {copy_label}\n {source_label}:"), src_text))
            .otherwise(F.concat(F.lit(f" not found in {source_label}\n {copy_label}:"), dst_text)))


def check_sample(src: DataFrame, dst: DataFrame, sample_keys: DataFrame, now: dt.datetime,
                 source_label: str = SOURCE_LABEL, copy_label: str = COPY_LABEL) -> DataFrame:
    """Verdict per sampled key found on at least one side (matches included).

    Columns: the keys, ``check_result`` (0 match, 1 changed, 2 source only,
    3 copy only), ``check_result_comment`` and ``check_time``.  Only rows of
    sampled keys enter the comparison shuffle.
    """
    keys = sample_keys.columns
    cols = value_columns(src, keys)
    sk = small_side(sample_keys.select(F.struct(*keys).alias("_k")))
    compared = compare(restrict_to_keys(src, sk, keys), restrict_to_keys(dst, sk, keys), keys, cols)
    types = {f.name: f.dataType for f in src.schema.fields}

    def rendered(row: str) -> Column:
        return report_row([F.col(k) for k in keys] + [F.col(f"{row}.{c}") for c in cols],
                          [types[k] for k in keys] + [types[c] for c in cols])

    code = F.create_map(*[x for s, c in VERDICT_CODES.items() for x in (F.lit(s), F.lit(c))])
    return compared.select(
        *keys,
        code[F.col("status")].cast("int").alias("check_result"),
        verdict_comment(F.col("status"), rendered("src_row"), rendered("dst_row"),
                        source_label, copy_label).alias("check_result_comment"),
        ntz(now).alias("check_time"))


def apply_sample_results(register: DataFrame, verdicts: DataFrame, instance: str, schema: str,
                         table: str) -> DataFrame:
    """The register with verdicts set on matching rows of the table; nothing added.

    A row matches a verdict when its key text, stripped of surrounding
    spaces, equals the verdict's key text.  Repeated registrations of a key
    all take the verdict; every other row keeps its values.  Rows of other
    tables bypass the join entirely, so a register dominated by one other
    table does not pile up in one join partition.
    """
    keys = [c for c in verdicts.columns if c not in ("check_result", "check_result_comment", "check_time")]
    v = verdicts.select(key_text([F.col(k) for k in keys]).alias("_kt"),
                        F.col("check_result").alias("_r"), F.col("check_result_comment").alias("_c"),
                        F.col("check_time").alias("_t"))
    mine = F.coalesce(is_table(instance, schema, table), F.lit(False))
    others = register.where(~mine).select(*REGISTER_COLUMNS)
    joined = register.where(mine).withColumn("_kt", F.trim("table_key_value")).join(v, "_kt", "left")
    hit = F.col("_r").isNotNull()
    updated = joined.select(
        *REGISTER_COLUMNS[:6],
        F.when(hit, F.col("_r")).otherwise(F.col("check_result")).alias("check_result"),
        F.when(hit, F.col("_c")).otherwise(F.col("check_result_comment")).alias("check_result_comment"),
        F.when(hit, F.col("_t")).otherwise(F.col("check_time")).alias("check_time"))
    return updated.unionByName(others)


def pending_rows(drawn: DataFrame, instance: str, schema: str, table: str, now: dt.datetime) -> DataFrame:
    """New register rows for drawn keys: key text, key names, insert time, no verdict.

    Raises ``ValueError`` if any key value is NULL or contains a TAB, since
    such a key could not be read back; nothing is returned then.
    """
    keys = drawn.columns
    bad = F.greatest(*[F.col(k).isNull() | F.col(k).cast("string").contains(KEY_SEP) for k in keys]) \
        if len(keys) > 1 else (F.col(keys[0]).isNull() | F.col(keys[0]).cast("string").contains(KEY_SEP))
    n_bad = drawn.where(bad).limit(1).count()
    if n_bad:
        raise ValueError("cannot register a NULL key or a key value containing TAB")
    return drawn.select(
        F.lit(instance).alias("instance_name"), F.lit(schema).alias("schema_name"), F.lit(table).alias("table_name"),
        key_text([F.col(k) for k in keys]).alias("table_key_value"),
        F.lit(KEY_SEP.join(keys)).alias("table_key_desc"),
        ntz(now).alias("insert_time"),
        F.lit(None).cast("int").alias("check_result"),
        F.lit(None).cast("string").alias("check_result_comment"),
        F.lit(None).cast("timestamp_ntz").alias("check_time"))


def register_sample(register: DataFrame, drawn: DataFrame, instance: str, schema: str, table: str,
                    now: dt.datetime) -> DataFrame:
    """The register plus one pending row per drawn key."""
    return register.select(*REGISTER_COLUMNS).unionByName(pending_rows(drawn, instance, schema, table, now))


def verdict_summary(register: DataFrame) -> DataFrame:
    """Per registered table: rows, distinct key texts, pending rows, verdict split, last check."""
    r = F.col("check_result")
    return register.groupBy("instance_name", "schema_name", "table_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("table_key_value").alias("keys"),
        F.count_if(r.isNull()).alias("pending"),
        F.count_if(r == 0).alias("n_match"),
        F.count_if(r == 1).alias("n_changed"),
        F.count_if(r == 2).alias("n_source_only"),
        F.count_if(r == 3).alias("n_dest_only"),
        F.max("check_time").alias("last_check_time"))


def stale_rows(register: DataFrame) -> DataFrame:
    """Distinct register rows still pending, or checked before they were registered."""
    reason = (F.when(F.col("check_result").isNull(), F.lit("pending"))
              .when(F.col("check_time") < F.col("insert_time"), F.lit("stale")))
    return (register.select(*REGISTER_COLUMNS).distinct()
            .select("instance_name", "schema_name", "table_name", "table_key_value", "insert_time",
                    reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def malformed_rows(register: DataFrame) -> DataFrame:
    """Distinct register rows whose key text cannot be matched to the key names it lists."""
    values = F.split(F.col("table_key_value"), KEY_SEP, -1)
    names = F.split(F.col("table_key_desc"), KEY_SEP, -1)
    reason = (F.when(F.col("table_key_value").contains("\u0001"), F.lit("wrong_separator"))
              .when(F.size(values) != F.size(names), F.lit("field_count"))
              .when(F.exists(values, lambda v: v.rlike("^\\s|\\s$")), F.lit("padding"))
              .when(F.exists(values, lambda v: v == ""), F.lit("empty_field")))
    return (register.select(*REGISTER_COLUMNS).distinct()
            .select("instance_name", "schema_name", "table_name", "table_key_value", "insert_time",
                    reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def keys_absent_both(src: DataFrame, dst: DataFrame, sample_keys: DataFrame) -> DataFrame:
    """Sampled keys that neither side holds."""
    keys = sample_keys.columns
    sk = small_side(sample_keys.select(F.struct(*keys).alias("_k")))
    # The big tables are only filtered by the (broadcast) sampled keys; the
    # anti-join then runs between two key sets no larger than the sample.
    present = (restrict_to_keys(src.select(*keys), sk, keys)
               .unionByName(restrict_to_keys(dst.select(*keys), sk, keys)).distinct())
    return sample_keys.join(present, keys, "left_anti")


def stored_verdicts(register: DataFrame, instance: str, schema: str, table: str,
                    key_schema: T.StructType) -> DataFrame:
    """Per key: the last stored verdict (latest check time, then larger code)."""
    names = [f.name for f in key_schema.fields]
    values = F.split(F.col("table_key_value"), KEY_SEP, -1)
    rows = register.where(is_table(instance, schema, table) & (F.col("table_key_desc") == KEY_SEP.join(names))
                          & F.col("check_result").isNotNull() & (F.size(values) == len(names)))
    parsed = rows.select(*[_parse_value(F.get(values, i), f.dataType).alias(f.name)
                           for i, f in enumerate(key_schema.fields)],
                         F.struct("check_time", "check_result").alias("_v")).dropna(subset=names)
    return (parsed.groupBy(*names).agg(F.max("_v").alias("_v"))
            .select(*names, F.col("_v.check_result").alias("old_result"),
                    F.col("_v.check_time").alias("old_check_time")))


def verdict_drift(stored: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Keys whose new verdict differs from the stored one."""
    keys = [c for c in stored.columns if c not in ("old_result", "old_check_time")]
    new = verdicts.select(*keys, F.col("check_result").alias("new_result"))
    return (stored.join(new, keys, "inner").where(F.col("old_result") != F.col("new_result"))
            .select(*keys, "old_result", "new_result", "old_check_time"))


def estimated_match_rate(src: DataFrame, dst: DataFrame, keys: Sequence[str], seed: int = 42,
                         sample_keys: int = 20000, oversample: float = 3.0) -> DataFrame:
    """Status shares estimated from a uniform random sample of distinct keys.

    Keys are ranked by a seeded 64-bit hash; the ``sample_keys`` lowest form
    a uniform sample without replacement (all keys when fewer).  A hash
    threshold from an approximate distinct count first thins the candidates
    so only a few times the sample size reaches the final top-n; if the
    threshold leaves too few, the full key set is used.  Only rows of the
    sampled keys are compared.
    """
    keys = list(keys)
    ids = src.select(*keys).unionByName(dst.select(*keys)).dropna(how="any")
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    est = ids.agg(F.approx_count_distinct(F.struct(*keys), 0.02).alias("n")).first()["n"] or 0
    candidates = ids.select(*keys, h.alias("_h"))
    if est > sample_keys * oversample:
        # xxhash64 is uniform over the signed 64-bit range.
        frac = sample_keys * oversample / est
        limit = int(-(2 ** 63) + frac * (2 ** 64))
        thinned = candidates.where(F.col("_h") < F.lit(limit)).distinct()
        if thinned.count() >= sample_keys:
            candidates = thinned
        else:
            candidates = candidates.distinct()
    else:
        candidates = candidates.distinct()
    sampled = candidates.orderBy("_h", *keys).limit(sample_keys).select(*keys)
    # The sample has at most sample_keys rows by construction.
    sk = small_side(sampled.select(F.struct(*keys).alias("_k")), known_rows=sample_keys)
    compared = compare(restrict_to_keys(src, sk, keys), restrict_to_keys(dst, sk, keys), keys,
                       value_columns(src, keys))
    total = F.count(F.lit(1))
    s = F.col("status")
    return compared.agg(
        total.alias("sampled_keys"),
        F.try_divide(F.count_if(s == MATCH), total).alias("est_match_share"),
        F.try_divide(F.count_if(s == CHANGED), total).alias("est_changed_share"),
        F.try_divide(F.count_if(s == SOURCE_ONLY), total).alias("est_source_only_share"),
        F.try_divide(F.count_if(s == DEST_ONLY), total).alias("est_dest_only_share"))
