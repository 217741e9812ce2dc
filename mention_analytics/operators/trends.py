"""When drugs are talked about, and which journals others follow."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mention_analytics.functions.dates import parse_publication_date
from mention_analytics.settings import materialize

RECORD = ("source", "file_name", "line_number")
# Rounds of influence whose results are mixed for a better start of the next ones.
ROUNDS_MIXED = 8


def _burst_search(months: Column, share: Column, penalty: float) -> Column:
    """The bursts, as (first, last) places in ``months``, with the largest total score.

    One pass over the months keeps two states: the best set of bursts so far, and the best
    one whose last burst is still open.  A state is (score, minus the months it covers,
    bursts), so that the greater one is the better one.
    """
    bursts = "array<struct<first:int,last:int>>"
    state = f"struct<done:struct<score:double,fewer:int,bursts:{bursts}>,open:struct<score:double,fewer:int,bursts:{bursts}>>"
    nothing = F.struct(F.lit(0.0).alias("score"), F.lit(0).alias("fewer"), F.array().cast(bursts).alias("bursts"))
    impossible = F.struct(F.lit(-math.inf).alias("score"), F.lit(0).alias("fewer"), F.array().cast(bursts).alias("bursts"))

    def step(acc: Column, place: Column) -> Column:
        month = F.element_at(months, place)
        gain = month["n"] * math.log(2) - share * month["records"]
        before = F.element_at(months, F.greatest(place - 1, F.lit(1)))
        # The months since the last one with a mention cost what they should have held.
        idle = share * (month["upto"] - month["records"] - before["upto"])
        apart = (month["number"] - before["number"]).cast("int")
        last = F.element_at(acc["open"]["bursts"], -1)
        longer = F.concat(F.slice(acc["open"]["bursts"], 1, F.size(acc["open"]["bursts"]) - 1), F.array(F.struct(last["first"].alias("first"), place.alias("last"))))
        stay = F.when(
            F.size(acc["open"]["bursts"]) > 0,
            F.struct((acc["open"]["score"] - idle + gain).alias("score"), (acc["open"]["fewer"] - apart).alias("fewer"), longer.alias("bursts")),
        ).otherwise(impossible)
        new = F.concat(acc["done"]["bursts"], F.array(F.struct(place.alias("first"), place.alias("last"))))
        start = F.struct((acc["done"]["score"] + gain - penalty).alias("score"), (acc["done"]["fewer"] - 1).alias("fewer"), new.alias("bursts"))
        now = F.greatest(stay, start)
        return F.struct(F.greatest(acc["done"], now).alias("done"), now.alias("open")).cast(state)

    begin = F.struct(nothing.alias("done"), impossible.alias("open")).cast(state)
    return F.aggregate(F.sequence(F.lit(1), F.size(months)), begin, step, lambda acc: acc["done"]["bursts"])


def drug_mention_bursts(records: DataFrame, mentions: DataFrame, penalty: float = 2.0) -> DataFrame:
    """Periods with far more mentions of a drug than usual: drug, first_month, last_month, n_mentions, n_expected, score.

    A drug is expected to have the same share of every month's records.  A
    period scores ln 2 for each mention, less the mentions expected, less
    ``penalty``, so it pays where a drug is mentioned about twice as often as
    usual.  Each drug has the set of periods with the highest total score, found
    by dynamic programming over its months; of equal sets, the shortest.

    Records without a usable date don't count.
    """
    month = F.trunc(parse_publication_date("date"), "month")
    totals = records.select(month.alias("month")).where("month IS NOT NULL").groupBy("month").agg(F.count(F.lit(1)).alias("records"))
    totals = materialize(totals, "records-by-month")
    everything = totals.agg(F.sum("records")).first()[0] or 0
    # One row for each month of the calendar: this window and the broadcast stay small.
    upto = F.sum("records").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    number = F.year("month") * 12 + F.month("month")
    totals = F.broadcast(totals.select("month", "records", upto.alias("upto"), number.alias("number")))
    named = mentions.select("drug", month.alias("month"), *RECORD).where("month IS NOT NULL").distinct()
    counts = named.groupBy("drug", "month").agg(F.count(F.lit(1)).alias("n")).join(totals, "month")
    drugs = counts.groupBy("drug").agg(
        F.array_sort(F.collect_list(F.struct("month", "n", "records", "upto", "number"))).alias("months"), (F.sum("n") / everything).alias("share")
    )
    found = drugs.select("drug", "share", "months", F.explode(_burst_search(F.col("months"), F.col("share"), penalty)).alias("burst"))
    first, last = F.element_at("months", F.col("burst.first")), F.element_at("months", F.col("burst.last"))
    inside = F.slice("months", F.col("burst.first"), F.col("burst.last") - F.col("burst.first") + 1)
    n = F.aggregate(inside, F.lit(0).cast("long"), lambda acc, m: acc + m["n"])
    expected = F.col("share") * (last["upto"] - first["upto"] + first["records"])
    out = found.select("drug", first["month"].alias("first_month"), last["month"].alias("last_month"), n.alias("n_mentions"), expected.alias("n_expected"))
    return out.withColumn("score", F.col("n_mentions") * math.log(2) - F.col("n_expected") - penalty)


def best_mix(products: Sequence[float]) -> np.ndarray:
    """Weights, adding up to 1, that leave the least of the changes with these inner products when mixed."""
    gram = np.array(products).reshape(ROUNDS_MIXED, ROUNDS_MIXED)
    scale = 1 / np.sqrt(np.maximum(np.diag(gram), np.finfo(float).tiny))
    weights = scale * (np.linalg.pinv(gram * np.outer(scale, scale), rcond=1e-13, hermitian=True) @ scale)
    return weights / weights.sum()


def journal_influence(mentions: DataFrame, follow: float = 0.85, exact: float = 1e-11) -> DataFrame:
    """How much others follow each journal in writing about a drug: journal, influence, n_drugs_led.

    The journals that mention a drug on its first day lead it, all others that
    mention it follow them.  A journal hands the share ``follow`` of its
    influence to those it follows, in proportion to the drugs; the rest, and
    all of a journal that follows nobody, goes to all journals alike.
    Influences add up to 1.

    Influence flows by way of the drugs, so pairs of journals are never made.
    After a few rounds, their results are mixed so that one more round would
    change the least (reduced-rank extrapolation), which saves most rounds.
    They end when one changes influences by at most the share ``exact``.
    Mentions without a usable date don't count.
    """
    dated = mentions.select("drug", "journal", parse_publication_date("date").alias("_day")).where("_day IS NOT NULL")
    first = dated.groupBy("drug", "journal").agg(F.min("_day").alias("_day"))
    roles = first.withColumn("leads", F.col("_day") == F.min("_day").over(Window.partitionBy("drug"))).select("drug", "journal", "leads")
    roles = materialize(roles, "journal-roles")
    leads = roles.where("leads").select("drug", "journal")
    leaders = leads.groupBy("drug").agg(F.count(F.lit(1)).alias("_leaders"))
    follows = roles.where("NOT leads").join(leaders, "drug")
    weights = follows.groupBy("journal").agg(F.sum("_leaders").alias("_weight"))
    follows = materialize(follows.join(weights, "journal").select("drug", "journal", "_weight"), "journals-followed")
    journals = materialize(roles.groupBy("journal").agg(F.sum(F.col("leads").cast("long")).alias("n_drugs_led")), "journals")
    n = journals.count()

    def flow(now: DataFrame) -> DataFrame:
        """One round: what each journal gets, with a part of its own, from the influences in ``now``."""
        through = follows.join(now, "journal").groupBy("drug").agg(F.sum(F.col("influence") / F.col("_weight")).alias("_part"))
        received = leads.join(through, "drug").groupBy("journal").agg(F.sum("_part").alias("_received"))
        return journals.join(received, "journal", "left").select("journal", (1 + follow * F.coalesce("_received", F.lit(0.0))).alias("influence"))

    # What everyone gets alike only scales the result, so each starts with one part and the sum is set right at the end.
    now = materialize(journals.select("journal", F.lit(1.0).alias("influence")), "influence")
    while True:
        rounds = [now, materialize(flow(now), "influence")]
        moved = rounds[1].join(now.select("journal", F.col("influence").alias("_before")), "journal").agg(F.sum(F.abs(F.col("influence") - F.col("_before")))).first()[0]
        now = rounds[1]
        if (moved or 0) <= exact * n:
            break
        for _ in range(ROUNDS_MIXED - 1):
            rounds.append(materialize(flow(rounds[-1]), "influence"))
        numbered = reduce(DataFrame.unionByName, [r.select("journal", F.lit(i).alias("_round"), "influence") for i, r in enumerate(rounds)])
        each = numbered.groupBy("journal").agg(F.transform(F.array_sort(F.collect_list(F.struct("_round", "influence"))), lambda r: r["influence"]).alias("_each"))
        each = materialize(each, "influence-rounds")
        change = [F.col("_each")[i + 1] - F.col("_each")[i] for i in range(ROUNDS_MIXED)]
        products = each.agg(*[F.sum(change[i] * change[j]) for i in range(ROUNDS_MIXED) for j in range(ROUNDS_MIXED)]).first()
        now = materialize(each.select("journal", sum(float(w) * F.col("_each")[i + 1] for i, w in enumerate(best_mix(products))).alias("influence")), "influence")
    total = now.agg(F.sum("influence")).first()[0]
    return now.join(journals, "journal").select("journal", (F.col("influence") / F.lit(total)).alias("influence"), "n_drugs_led")
