"""Silver cleaning: drop incomplete keys, impute, normalize, coerce, validate, deduplicate.

The steps run per upload batch and in a fixed order; every rule applies only to
the columns its naming rule selects (see ``refinery.operators.roles``):

1. rows with a null key are dropped (and quarantined with a reason);
2. numeric non-key columns are filled with the batch's exact median;
3. text columns are normalized, money columns parsed, date columns parsed;
4. negative money, bad phone and bad e-mail invalidate a row; reasons are
   accumulated in rule order and joined by '; ';
5. the first row per (batch, keys, validity) in upload order is kept, later
   copies are quarantined as duplicates; a valid and an invalid copy both stay.

Validity mostly depends on row-local values only, so deduplication is decided before
the median fill, unless a filled column is itself checked for negative values. Silver alone needs
one shuffle: every task passes on only the first row it has of each group, so copies of a hot key
don't meet in one task. Where the dropped rows are needed too, the first row of each group with copies is found by an
aggregation and joined back, so that partial aggregation and adaptive skew-join splitting do the same.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from refinery.functions.joins import bounded_broadcast
from refinery.functions.numbers import clean_double, parse_number
from refinery.functions.dates import parse_timestamp
from refinery.functions.rules import email_ok, phone_ok
from refinery.functions.text import normalize_text
from refinery.operators import roles
from refinery.operators.landing import ROW_ORDER
from refinery.operators.ranking import exact_medians

VALID = "is_valid_record"
REASON = "error_reason"
DUPLICATE_REASON = "Duplicate record"
#: Lineage that Silver always has; where a table lacks it, it is empty.
REQUIRED_LINEAGE = ["_source_system", "_ingestion_timestamp"]
#: Columns Silver renames because it sets them itself.
RENAMED = {"status": "raw_status"}


@dataclass
class CleanPlan:
    """Which columns each rule touches, resolved from a Bronze schema."""

    keys: list[str]
    impute: list[str]
    text: list[str]
    numeric: list[str]
    dates: list[str]
    non_negative: list[str]
    phone: str | None
    email: str | None
    batch: str | None


def plan_cleaning(
    schema: StructType,
    keys: list[str] | None = None,
    impute_cols: list[str] | None = None,
    date_cols: list[str] | None = None,
    batch_col: str | None = "batch_id",
) -> CleanPlan:
    """Resolve the column lists of every cleaning rule from the schema.

    Rows of a table without ``batch_col`` belong to one batch if their batch time is the same.
    """
    if batch_col and batch_col not in schema.fieldNames():
        batch_col = "_ingestion_timestamp"
    users = roles.user_columns(schema)
    keys = roles.infer_keys(schema) if keys is None else list(keys)
    text = [c for c in users if c in roles.TEXT_COLUMNS]
    if impute_cols is None:
        impute_cols = [
            c for c in users
            if c not in keys and c not in text and isinstance(schema[c].dataType, NumericType)
        ]
    numeric = [c for c in users if c in roles.NUMERIC_COLUMNS and c not in impute_cols]
    if date_cols is None:
        date_cols = roles.date_columns(schema)
    date_cols = [c for c in date_cols if isinstance(schema[c].dataType, StringType)]
    return CleanPlan(
        keys=keys,
        impute=list(impute_cols),
        text=text,
        numeric=numeric,
        dates=date_cols,
        non_negative=[c for c in roles.NON_NEGATIVE_COLUMNS if c in users],
        phone="phone" if "phone" in users else None,
        email="email" if "email" in users else None,
        batch=batch_col if batch_col and batch_col in schema.fieldNames() else None,
    )


@dataclass
class SilverResult:
    """Lazy outputs of one cleaning run."""

    silver: DataFrame  #: surviving rows, cleaned, with validity and reasons
    rejected: DataFrame  #: dropped Bronze rows with ``reject_reason``
    flagged: DataFrame  #: rows with complete keys and their flags, before deduplication
    groups: DataFrame  #: one row per deduplication group: kept row and duplicates
    medians: DataFrame  #: per batch fill values of the imputed columns
    plan: CleanPlan
    persisted: list = field(default_factory=list)

    def release(self) -> None:
        """Drop data kept for a run with ``persist``."""
        for df in self.persisted:
            df.unpersist()


def _filled(c: str) -> Column:
    return F.coalesce(clean_double(F.col(c)), F.col(f"_med_{c}"))


def _neg(schema: StructType, plan: CleanPlan, c: str) -> Column:
    value = _filled(c) if c in plan.impute else parse_number(F.col(c), schema[c].dataType)
    return F.coalesce(value < 0, F.lit(False))


def _missing(schema: StructType, c: str) -> Column:
    x = F.col(c)
    return x.isNull() | F.isnan(x.cast("double")) if isinstance(schema[c].dataType, NumericType) else x.isNull()


def with_quality(df: DataFrame, schema: StructType, plan: CleanPlan) -> DataFrame:
    """``df`` with ``is_valid_record`` and ``error_reason`` from the row's values.

    Every rule is checked once, in a step of its own: both columns need its result. A money column that is filled has its fill value at hand as ``_med_<column>``.

    Reason order: imputations in column order, negatives in rule order, phone,
    e-mail. Imputation is recorded but never invalidates a row.
    """
    imputed = [(F.when(_missing(schema, c), F.lit(f"Imputed {c}"))) for c in plan.impute]
    hits = [(_neg(schema, plan, c), f"Negative {c}") for c in plan.non_negative]
    if plan.phone:
        hits.append((~phone_ok(F.col(plan.phone)), "Invalid phone format"))
    if plan.email:
        hits.append((~email_ok(F.col(plan.email)), "Invalid email format"))
    broken = [f"_broken_{i}" for i in range(len(hits))]
    reasons = imputed + [F.when(F.col(b), F.lit(r)) for b, (_, r) in zip(broken, hits, strict=True)]
    invalid = F.lit(False)
    for b in broken:
        invalid = invalid | F.col(b)
    checked = df.select("*", *[h.alias(b) for b, (h, _) in zip(broken, hits, strict=True)])
    reason = F.concat_ws("; ", *reasons) if reasons else F.lit("")
    return checked.select(*[F.col(f"`{c}`") for c in df.columns], (~invalid).alias(VALID), reason.alias(REASON))


def null_key_reason(keys: list[str]) -> Column:
    """Reason naming the first null key, in key order."""
    return F.coalesce(*[F.when(F.col(k).isNull(), F.lit(f"NULL in primary key '{k}'")) for k in keys])


def clean(
    bronze: DataFrame,
    keys: list[str] | None = None,
    impute_cols: list[str] | None = None,
    date_cols: list[str] | None = None,
    batch_col: str | None = "batch_id",
    batch_bound: int | None = None,
    persist: bool = False,
    many_values: bool = False,
    window: bool = True,
) -> SilverResult:
    """Clean Bronze rows into Silver rows, per batch.

    ``batch_bound`` is a proven upper bound on the number of batches (from the
    upload manifest); with it the per-batch fill values are broadcast. With
    ``persist`` the deduplicated rows are kept (memory, then disk) so that
    writing Silver and the rejected rows runs the cleaning once; call
    ``release()`` on the result afterwards. ``many_values`` finds medians by range partitions, so that no
    task holds all values of a batch; use it for columns such as amounts in very large batches.
    Without ``window`` Silver is found by aggregation and join too, as with ``persist``.
    """
    if ROW_ORDER not in bronze.columns:
        bronze = bronze.withColumn(ROW_ORDER, F.struct(F.monotonically_increasing_id().alias("i")))
    schema = bronze.schema
    kept_refs: list[DataFrame] = []
    plan = plan_cleaning(schema, keys, impute_cols, date_cols, batch_col)
    batch = [plan.batch] if plan.batch else []
    body = [c for c in bronze.columns if c != "layer" and c != ROW_ORDER]

    if plan.keys:
        incomplete = F.lit(False)
        for k in plan.keys:
            incomplete = incomplete | F.col(k).isNull()
        null_rejects = bronze.filter(incomplete).select(*body, null_key_reason(plan.keys).alias("reject_reason"))
        kept = bronze.filter(~incomplete)
    else:
        null_rejects = bronze.limit(0).select(*body, F.lit(None).cast("string").alias("reject_reason"))
        kept = bronze

    med_aggs = [F.coalesce(F.median(clean_double(F.col(c))), F.lit(0.0)).alias(f"_med_{c}") for c in plan.impute]
    if med_aggs and batch:
        medians = exact_medians(kept, plan.impute, plan.batch) if many_values else kept.groupBy(*batch).agg(*med_aggs)
    else:
        medians = kept.agg(*med_aggs) if med_aggs else kept.select(*batch).distinct()

    def with_medians(df: DataFrame) -> DataFrame:
        if med_aggs and batch:
            bounded = bounded_broadcast(medians, known_rows=batch_bound) if batch_bound is not None else medians
            m = bounded.select(*[F.col(c).alias(f"_m_{c}") for c in batch], *[f"_med_{c}" for c in plan.impute])
            return df.join(m, df[plan.batch].eqNullSafe(m[f"_m_{plan.batch}"]), "left")
        fills = medians.first().asDict() if med_aggs else {}
        return df.select("*", *[F.lit(v).cast("double").alias(k) for k, v in fills.items()])

    early = any(c in plan.non_negative for c in plan.impute)
    fills = [f"_med_{c}" for c in plan.impute] if early else []
    flagged = with_quality((with_medians(kept) if early else kept).select(*bronze.columns, *fills), schema, plan)

    group_cols = batch + plan.keys + [VALID]
    if plan.keys:
        groups = flagged.groupBy(*group_cols).agg(
            F.min(ROW_ORDER).alias("_first"), F.count(F.lit(1)).alias("_rows")
        )
        g = groups.filter("_rows > 1").select(*[F.col(c).alias(f"_g_{c}") for c in group_cols], "_first")
        cond = None
        for c in group_cols:
            e = flagged[c].eqNullSafe(g[f"_g_{c}"]) if c in batch else flagged[c] == g[f"_g_{c}"]
            cond = e if cond is None else cond & e
        only = F.col("_first").isNull()
        marked = flagged.join(g.hint("shuffle_hash"), cond, "left").select(
            *[flagged[c] for c in flagged.columns], (only | (F.col(ROW_ORDER) == F.col("_first"))).alias("_keep"))
        if persist:
            marked = marked.persist(StorageLevel.MEMORY_AND_DISK)
            kept_refs.append(marked)
        if persist or not window:
            survivors = marked.filter("_keep")
        else:
            nth = F.row_number().over(Window.partitionBy(*group_cols).orderBy(ROW_ORDER))
            survivors = flagged.withColumn("_nth", nth).filter("_nth = 1")
        dup_rejects = marked.filter(~F.col("_keep")).select(*body, F.lit(DUPLICATE_REASON).alias("reject_reason"))
    else:
        groups = flagged.limit(0).select(*group_cols, F.lit(None).alias("_first"), F.lit(0).cast("bigint").alias("_rows"))
        survivors = flagged
        dup_rejects = null_rejects.limit(0)

    survivors = survivors if early else with_medians(survivors)
    out = []
    for c in body:
        dt = schema[c].dataType
        if c in plan.impute:
            out.append(_filled(c).alias(c))
        elif c in plan.numeric:
            out.append(parse_number(F.col(c), dt).alias(c))
        elif c in plan.text:
            out.append(normalize_text(F.col(c)).alias(c))
        elif c in plan.dates:
            out.append(parse_timestamp(F.col(c)).alias(c))
        elif c in RENAMED:
            out.append(F.col(c).alias(RENAMED[c]))
        else:
            out.append(F.col(c))
    silver = survivors.select(
        *out,
        *[F.lit("").alias(c) for c in REQUIRED_LINEAGE if c not in body],
        F.col(VALID),
        F.col(REASON),
        F.lit("validated").alias("status"),
        F.lit("silver").alias("layer"),
        F.col(ROW_ORDER),
    )
    rejected = null_rejects.unionByName(dup_rejects)
    groups_out = groups.select(*group_cols, "_first", (F.col("_rows") - 1).alias("duplicates"))
    return SilverResult(silver, rejected, flagged.drop(*fills), groups_out, medians, plan, kept_refs)


def impute_report(result: SilverResult, column: str) -> DataFrame:
    """Rows with complete keys with one column filled by its batch median and an ``imputed`` flag."""
    plan = result.plan
    flagged = result.flagged
    med = result.medians
    if plan.batch:
        m = med.select(F.col(plan.batch).alias("_m_b"), f"_med_{column}")
        flagged = flagged.join(m, flagged[plan.batch].eqNullSafe(m["_m_b"]), "left")
    else:
        fills = med.first().asDict()
        flagged = flagged.select("*", *[F.lit(v).cast("double").alias(k) for k, v in fills.items()])
    missing = _missing(flagged.schema, column)
    return flagged.select(
        "*",
        _filled(column).alias("_filled"),
        missing.alias("imputed"),
    )


def quality_summary(silver: DataFrame, run_time: Column, batch_col: str | None = "batch_id") -> DataFrame:
    """Per batch: totals, valid share (0-100, 2 places, halves to even) and distinct reason lists."""
    by = [batch_col] if batch_col else []
    agg = silver.groupBy(*by).agg(
        F.count(F.lit(1)).alias("Total_Records"),
        F.count_if(F.col(VALID)).alias("Valid_Records"),
        F.count_if(~F.col(VALID)).alias("Invalid_Records"),
        F.sort_array(F.collect_set(F.when(~F.col(VALID), F.col(REASON)))).alias("Quality_Issues"),
    )
    pct = F.coalesce(F.bround(F.try_divide(F.col("Valid_Records") * 100.0, F.col("Total_Records")), 2), F.lit(0.0))
    return agg.select(
        *by,
        run_time.alias("Export_Timestamp"),
        "Total_Records",
        "Valid_Records",
        "Invalid_Records",
        pct.alias("Valid_Percentage"),
        "Quality_Issues",
    )
