"""Mix sources to target weights by pivotal dependent rounding.

Every source gets a target size.  A document's expected number of copies is its
source's target over its source's size; the whole part is taken as it is and the
fraction is rounded so that the source's total stays on its target:

* two documents with fractional copies meet, and mass (copies times size) moves
  at random from one to the other until one of them is whole.  The chances keep
  both expectations, and the mass of the pair never changes.  The coin for that is
  independent of the order in which documents meet;
* the one left over goes on to the next meeting.  Meetings run in small blocks
  of a source, and the blocks' leftovers meet again in fewer blocks, as a tree,
  until one document per source is left, which is rounded to the nearer side.

A source's result therefore misses its target by at most half of one document.
Coins come from a hash of the document, so reruns agree.

Everything is DataFrame expressions.  A block holds about ``FAN_IN`` documents
whatever the source's size, so a source with most of the rows is as parallel as
many small ones.

Odd input: a null source is a source of its own, last in order.  Rows that share
id and source are copied together.  Null or negative sizes count as 0, and such
documents are never taken.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigroll.llm.words import word_count
from rigroll.session import stored

FAN_IN = 128


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_copies: int) -> DataFrame:
    """(source, source_size, target): the shares of all sizes by weight.

    ``sizes`` has (source, size).  Sources in code-point order, null last, take
    the weights in turn.  No target exceeds ``most_copies`` times its source's
    size; what is above is shared again by weight.  The table has one row per
    source, which is all that the ordering below ever sorts.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap, weight = F.col("cap"), F.col("weight")
    everything = Window.partitionBy()
    fuller = Window.orderBy(cap / weight, F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def left(amount: Column) -> Column:
        return F.sum(amount).over(everything) - F.coalesce(F.sum(amount).over(fuller), F.lit(0.0))

    # Were the sources before this one capped, the rest would get this much per weight.
    # The level rises while capping is due and falls after, so the greatest one holds.
    full = F.sum(cap).over(everything) / most_copies
    capped = F.coalesce(F.sum(cap).over(fuller), F.lit(0.0))
    return (
        totals.withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), (place % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size").cast("double") * most_copies)
        .withColumn("level", (full - capped) / left(weight))
        .withColumn("target", F.least(cap, F.max("level").over(everything) * weight))
        .select("source", "source_size", "target")
    )


def _coin(*of: Column) -> Column:
    """A number in [0, 1) fixed by what it is drawn for."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 52)).cast("double") / float(1 << 52)


def _meet(state: Column, new: Column) -> Column:
    """Let the block's open document meet the next one; one of them becomes whole."""
    old = state["open"]
    total = old["mass"] + new["mass"]
    to_old = F.least(old["size"] - old["mass"], new["mass"])
    to_new = F.least(old["mass"], new["size"] - new["mass"])
    old_gains = new["coin"] * (to_old + to_new) < to_new

    def outcome(done: Column, taken: bool, still: Column, mass: Column) -> Column:
        open_ = F.struct(*[still[f].alias(f) for f in ("size", "id")], mass.alias("mass"))
        whole = F.struct(done["id"].alias("id"), F.lit(taken).alias("taken"))
        return F.struct(open_.alias("open"), F.concat(state["whole"], F.array(whole)).alias("whole"))

    return (
        F.when(old.isNull(), F.struct(
            F.struct(*[new[f].alias(f) for f in ("size", "id", "mass")]).alias("open"),
            state["whole"].alias("whole"),
        ))
        .when(old_gains & (total >= old["size"]), outcome(old, True, new, total - old["size"]))
        .when(old_gains, outcome(new, False, old, total))
        .when(total >= new["size"], outcome(new, True, old, total - new["size"]))
        .otherwise(outcome(old, False, new, total))
    )


def round_copies(units: DataFrame, seed: int = 0, fan_in: int = FAN_IN) -> DataFrame:
    """(id, source, taken) for ``units`` of (id, source, size, mass), 0 < mass < size.

    ``mass`` is the expected part of ``size`` to take.  All of a source's taken
    sizes sum to its mass, give or take half of one unit.
    """
    id_type = units.schema["id"].dataType.simpleString()
    start = F.struct(
        F.lit(None).cast(f"struct<size:double,id:{id_type},mass:double>").alias("open"),
        F.array().cast(f"array<struct<id:{id_type},taken:boolean>>").alias("whole"),
    )
    counts = units.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    rest = (
        units.alias("u")
        .join(counts.alias("c"), F.col("u.source").eqNullSafe(F.col("c.source")))
        .select("u.id", "u.source", F.col("size").cast("double"), F.col("mass").cast("double"), "n")
    )
    done, level, most = [], 0, counts.agg(F.max("n")).first()[0] or 0
    while True:
        level += 1
        blocks = F.ceil(F.col("n") / float(fan_in**level))
        met = (
            rest.withColumn("block", F.pmod(F.xxhash64("id", F.lit(seed), F.lit(level)), blocks))
            .withColumn("turn", F.xxhash64("id", F.lit(seed), F.lit(-level)))
            .withColumn("coin", _coin(F.lit("coin"), F.col("id"), F.lit(seed), F.lit(level)))
            .groupBy("source", "n", "block")
            # Largest first: what is open at the end is then likely small.
            .agg(F.sort_array(F.collect_list(F.struct("size", "turn", "id", "coin", "mass")), asc=False).alias("items"))
            .select("source", "n", F.aggregate("items", start, _meet).alias("met"))
        )
        met = stored(met.select("source", "n", "met.open", "met.whole"), "mixing")
        done.append(met.select("source", F.inline("whole")).select("id", "source", "taken"))
        rest = met.select("source", "n", "open.*")
        if fan_in**level >= most:
            break
    done.append(rest.select("id", "source", (F.col("mass") * 2 >= F.col("size")).alias("taken")))
    out = done[0]
    for part in done[1:]:
        out = out.union(part)
    return out


def mix_sources(
    sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_copies: int = 3, seed: int = 0
) -> DataFrame:
    """(id, source, source_size, target, copies) per id and source of ``sizes``.

    ``sizes`` has (id, source, size), one row per document; it is read several
    times, so pass a stored table.
    """
    units = sizes.groupBy("id", "source").agg(
        F.sum(F.greatest(F.coalesce(F.col("size"), F.lit(0)), F.lit(0))).alias("size")
    )
    targets = source_targets(units, weights, most_copies)
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = stored(
        units.alias("u")
        .join(targets.alias("t"), F.col("u.source").eqNullSafe(F.col("t.source")))
        .select("id", "u.source", "size", "source_size", "target", wanted.alias("wanted"))
        .withColumn("whole", F.floor("wanted"))
        .withColumn("mass", (F.col("wanted") - F.col("whole")) * F.col("size")),
        "mixing-plan",
    )
    extra = round_copies(
        planned.where((F.col("mass") > 0) & (F.col("mass") < F.col("size"))).select("id", "source", "size", "mass"),
        seed,
    ).where("taken")
    same = F.col("p.id").eqNullSafe(F.col("x.id")) & F.col("p.source").eqNullSafe(F.col("x.source"))
    copies = F.col("whole") + F.when(F.col("taken"), 1).otherwise(0)
    return planned.alias("p").join(extra.alias("x").hint("merge"), same, "left").select(
        "p.id", "p.source", "source_size", "target",
        F.when(F.col("size") > 0, copies).otherwise(0).cast("long").alias("copies"),
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """(id, source, size) of ``docs`` with the number of words as size, stored."""
    return stored(
        docs.select(F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size")),
        "mixing-sizes",
    )


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken."""
    plan = mix_sources(document_sizes(docs), seed=seed).where("copies > 0")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & F.col("row.source").eqNullSafe(F.col("source"))
    return (
        rows.join(plan.hint("merge"), same)
        # Rows that share their id with one that has words may have none themselves.
        .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
        .select("row.*")
    )
