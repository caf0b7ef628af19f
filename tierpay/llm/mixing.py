"""Mix sources to target weights, using only built-in functions and without sorting documents.

Each source is repeated for as many full epochs as fit in its target. The remainder is filled by
hash-based sampling: documents whose sampling hash (``lot``) is below the source's threshold get one
extra copy. A histogram of sizes by the leading hash bits locates the bucket containing the
threshold. Only that bucket is refined by the next bits, until it holds a single hash value. A source
of any size is thus aggregated to a few thousand sums before each shuffle, and a larger budget always
selects a superset of a smaller one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierpay.llm.frames import Materializer, settle, spare_name, workspace
from tierpay.llm.text import has_words
from tierpay.operators.joins import broadcast_if_small, union_by_name

_LOT_BITS, _BUCKET_BITS = 60, 12


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    ids_only: bool = False,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    The budget is ``budget_share`` of the total size, allocated to sources by their ``weight`` in
    ``weights``. Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed to the other sources. Each source's sampled size is within half a document of its
    target. ``size`` defaults to the word count.

    Returns all rows and columns plus ``size``, ``source_size``, ``target`` and ``copies``,
    overwriting existing columns with those names. With ``ids_only``, the id and source are the only
    input columns returned, and the texts are scanned once instead of twice.

    A null source is treated as its own source. Duplicate weight rows are summed. Sources without a
    positive weight and documents without a positive size get zero copies. Rows with the same id and
    text share a sampling hash and are sampled as one document. Each text must fit in a task's
    memory, empty input produces empty output, and results are deterministic.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share can't be negative, and max_epochs must be at least 1"
        )
    # Using has_words lets the second scan skip the word count unless the caller selects the size.
    has_size = has_words(text_column) if size is None else F.col("size") > 0
    size = F.greatest(word_count(text_column) if size is None else size, F.lit(0)).cast(
        "long"
    )
    doc_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), id_column, text_column), 64 - _LOT_BITS
    )
    # Wrap the source in a struct to make the join key null-safe.
    source = F.struct(F.col(source_column).alias("name"))
    join_key = spare_name("source")
    plan_column = spare_name("terms")
    projection = {
        "id": F.col(id_column),
        "source": source,
        "lot": doc_hash,
        "size": size,
    }
    hashed_docs = settle(
        docs.select([column.alias(name) for name, column in projection.items()])
    )
    with workspace(docs.sparkSession) as materialize:
        weight = F.sum(F.greatest(F.col("weight").cast("double"), F.lit(0.0))).alias(
            "weight"
        )
        sources = materialize(
            hashed_docs.groupBy("source")
            .agg(F.sum("size").alias("source_size"))
            .join(weights.groupBy(source.alias("source")).agg(weight), "source", "left")
            .fillna({"weight": 0.0})
        )
        targets = _compute_source_targets(sources, budget_share, max_epochs)
        plan = targets.join(
            _compute_sampling_thresholds(hashed_docs, targets, materialize),
            "source",
            "left",
        )
        plan = settle(
            plan.select(
                F.col("source").alias(join_key), F.struct("*").alias(plan_column)
            )
        )
    if ids_only:
        rows = hashed_docs.withColumnRenamed("source", join_key)
        doc_hash = F.col("lot")
        has_size = F.col("size") > 0
    else:
        rows = docs.withColumns({join_key: source, "size": size})
    source_plan = F.col(plan_column)
    copies = source_plan.epochs + F.when(doc_hash < source_plan.threshold, 1).otherwise(
        0
    )
    output_columns = {
        "source_size": source_plan.source_size,
        "target": source_plan.target,
        "copies": F.when(has_size, copies).otherwise(0),
    }
    mixed = rows.join(broadcast_if_small(plan), join_key).withColumns(output_columns)
    if ids_only:
        id_and_source = F.col("id").alias(id_column), F.col(join_key)["name"].alias(
            source_column
        )
        return mixed.select(*id_and_source, "size", *output_columns)
    return mixed.drop(join_key, plan_column)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``epoch`` column."""
    epochs = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1))
    return mixed.withColumn("epoch", F.explode(epochs))


def _compute_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and a remainder (``rest``)."""
    weight = F.col("weight")
    cap = (F.col("source_size") * max_epochs).cast("double")
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        remaining_budget = F.sum("source_size") * float(budget_share) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale
    return (
        sources.withColumn("target", F.least(cap, weight * scale))
        .withColumn(
            "epochs", F.expr("int(coalesce(try_divide(target, source_size), 0))")
        )
        .withColumn("rest", F.expr("target - epochs * source_size"))
    )


def _compute_sampling_thresholds(
    hashed_docs: DataFrame, targets: DataFrame, materialize: Materializer
) -> DataFrame:
    """Find the hash threshold whose sampled size is closest to each source's positive ``rest``."""
    pending = targets.filter("rest > 0").selectExpr("source", "0L AS bucket", "rest")
    cumulative_window = Window.partitionBy("source").orderBy("bucket")
    thresholds = []
    for shift in reversed(range(0, _LOT_BITS, _BUCKET_BITS)):
        bucketed = hashed_docs.withColumn(
            "bucket", F.shiftright("lot", shift + _BUCKET_BITS)
        )
        histogram = (
            bucketed.join(broadcast_if_small(pending), ["source", "bucket"])
            .groupBy("source", "rest", F.shiftright("lot", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("size"),
                F.min("lot").alias("low"),
                F.max("lot").alias("high"),
            )
        )
        remainder = F.col("rest") - (
            F.sum("size").over(cumulative_window) - F.col("size")
        )
        boundaries = materialize(
            histogram.withColumn("rest", remainder).filter("rest >= 0 AND rest < size")
        )
        resolved = boundaries.filter("low = high")
        thresholds.append(
            resolved.selectExpr(
                "source", "low + if(2 * rest >= size, 1, 0) AS threshold"
            )
        )
        pending = boundaries.filter("low < high").select("source", "bucket", "rest")
        if pending.isEmpty():
            break
    return union_by_name(thresholds)
