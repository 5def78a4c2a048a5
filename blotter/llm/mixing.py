"""Mix sources to target weights by repeating or leaving out whole documents.

A source whose share of the mix should be r times its share of the corpus has repetition rate r.
Each document is taken a Poisson-distributed number of times with that mean. The number comes from
inverting the distribution at a point that a hash of the document's id and the seed gives, so it
does not depend on how the rows are partitioned, and a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.storage import settle


def uniform(*columns: Column) -> Column:
    """A number in [0, 1) that a hash of the columns gives."""
    return F.call_function("shiftrightunsigned", F.xxhash64(*columns), F.lit(11)) / float(1 << 53)


def poisson_steps(rate: Column) -> Column:
    """The distribution function of Poisson(rate) at 0, 1, 2, ... as far as doubles tell it from 1."""
    last = (rate + 12 * F.sqrt(rate) + 30).cast("int")
    points = F.aggregate(
        F.sequence(F.lit(1), last),
        F.struct(F.array(F.exp(-rate)).alias("below"), (-rate).alias("log")),
        lambda a, k: F.transform(
            F.array(a["log"] + F.log(rate) - F.log(k)),
            lambda log: F.struct(F.concat(a["below"], F.array(F.element_at(a["below"], -1) + F.exp(log))).alias("below"), log.alias("log")),
        )[0],
    )
    return F.when(rate > 0, points["below"]).otherwise(F.array(F.lit(2.0)))


def repetition_rates(docs: DataFrame, source: Column, text_col: str, weights: dict[str, float] | None, exponent: float) -> DataFrame:
    """(source, n, rate) for every source that has text and a weight; n is its number of rows.

    Sizes are counted in characters. Without weights, a source weighs its size to the power exponent, and
    rows without a source are one more source.
    """
    sizes = docs.groupBy(source.alias("source")).agg(F.count("*").alias("n"), F.sum(F.length(text_col)).alias("chars"))
    if weights is None:
        weight = F.pow("chars", F.lit(exponent))
    else:
        names, values = list(weights), [float(w) for w in weights.values()]
        weight = F.element_at(F.map_from_arrays(F.lit(names), F.lit(values)), F.col("source")) if names else F.lit(None).cast("double")
    sizes = settle(sizes.where("chars > 0").withColumn("weight", weight))
    total = sizes.agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weight"))
    rate = F.col("weight") / F.col("all_weight") * F.col("all_chars") / F.col("chars")
    return sizes.where("weight > 0").join(F.broadcast(total)).select("source", "n", rate.alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", exponent: float = 0.5, hot: int = 1000, seed: int = 17) -> DataFrame:
    """The mixed corpus in random order: the rows of docs, each 0, 1 or more times, with its columns.

    weights gives each source's share of the characters; sources that it lacks are left out. Without
    it, every source weighs its size to the power `exponent`, and rows without a source count as one more
    source. The mix is about as long as docs. Empty and null texts are repeated like the others of their
    source, and left out where a source has no text at all. Rows with equal ids are drawn alike; a null id
    counts as an id. Extra columns stay as they are.

    The rates of the `hot` sources with most rows are broadcast; rows of other sources are joined with theirs
    by source. That never changes the result.
    """
    source = F.col(source_col).cast("string")
    rates = settle(repetition_rates(docs, source, text_col, weights, exponent))
    known = rates.where("source IS NOT NULL")
    hottest = known.orderBy(F.desc("n"), "source").limit(hot).unionByName(rates.where("source IS NULL")).withColumn("steps", poisson_steps(F.col("rate")))
    table = hottest.agg(
        F.map_from_entries(F.collect_list(F.when(F.col("source").isNotNull(), F.struct("source", "steps")))).alias("named"),
        F.first(F.when(F.col("source").isNull(), F.col("steps")), ignorenulls=True).alias("unnamed"),
    )
    columns = [F.col(f"doc.`{c}`") for c in docs.columns]
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), source.alias("source")).join(F.broadcast(table))
    steps = F.when(F.col("source").isNull(), F.col("unnamed")).otherwise(F.element_at("named", F.col("source")))
    drawn = packed.select("doc", steps.alias("steps"))
    if known.count() > hot:
        others = packed.where(F.col("source").isNotNull() & ~F.map_contains_key("named", F.col("source"))).select("doc", "source")
        drawn = drawn.where("steps IS NOT NULL").unionByName(others.join(known, "source").select("doc", poisson_steps(F.col("rate")).alias("steps")))
    point = uniform(F.col(f"doc.`{id_col}`").cast("string"), F.lit(seed))
    times = F.coalesce(F.size(F.filter("steps", lambda below: below <= point)), F.lit(0))
    copies = drawn.select("doc", times.alias("times")).where("times > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
    place = F.xxhash64(F.col(f"doc.`{id_col}`").cast("string"), "copy", F.lit(seed + 1))
    return copies.withColumn("place", place).repartition("place").sortWithinPartitions("place").select(*columns)


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of a folder, with large sources thinned out and small ones repeated."""
    return mix_sources(spark.read.parquet(f"{source_dir}/documents.parquet"))
