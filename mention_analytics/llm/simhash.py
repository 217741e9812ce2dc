"""SimHash fingerprints of documents, and search for those within a Hamming radius.

Every word with its next one is a term.  The bits of a term's hash vote for
or against the bits of the fingerprint, once per occurrence, so texts that
share most terms agree in most bits.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mention_analytics.settings import materialize

BITS = 64
# Two votes are counted in one 64-bit sum, 32 bits apart.
PAIR = (1 << 32) + 1
# Nearly all copies whose word 5-grams have a Jaccard similarity of 0.8 are within this many bits.
NEAR_BITS = 8


def term_hashes(text: Column) -> Column:
    """Hashes of each word with the next one, in lower case; the last word stands alone."""
    words = F.split(F.lower(text), r"[\x20\x09-\x0D]+")
    # The one-element array binds the words to a name, so that they are split once.
    hashes = F.transform(F.array(words), lambda w: F.zip_with(w, F.slice(w, 2, F.size(w)), lambda a, b: F.xxhash64(a, b)))
    return F.get(hashes, F.lit(0))


def fingerprints(texts: DataFrame, keys: list[str], hashes: str) -> DataFrame:
    """One row per distinct ``keys``: their columns and ``fingerprint`` (long).

    ``hashes`` names the array of term hashes.  Rows with equal keys vote
    together, which for equal texts gives the fingerprint of one.
    """
    votes = [F.sum(F.shiftright("_h", j).bitwiseAND(F.lit(PAIR))).alias(f"_v{j}") for j in range(BITS // 2)]
    counted = texts.select(*keys, F.explode_outer(hashes).alias("_h")).groupBy(*keys).agg(F.count("_h").alias("_n"), *votes)

    def bit(k: int) -> Column:
        count = F.col(f"_v{k}").bitwiseAND(F.lit(2**32 - 1)) if k < 32 else F.shiftrightunsigned(f"_v{k - 32}", 32)
        value = 1 << k if k < BITS - 1 else -(1 << k)
        return F.when(count * 2 > F.col("_n"), F.lit(value).cast("long")).otherwise(F.lit(0).cast("long"))

    return counted.select(*keys, reduce(Column.bitwiseOR, map(bit, range(BITS))).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def block_keys(fingerprint: Column, blocks: int, flips: int) -> Column:
    """A key for each block of the fingerprint, also with up to ``flips`` of the block's bits turned."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]

    def keys(table: int) -> Column:
        low, high = edges[table], edges[table + 1]
        turned = [signed(sum(1 << bit for bit in bits)) for n in range(flips + 1) for bits in combinations(range(low, high), n)]
        block = fingerprint.bitwiseAND(F.lit(signed((1 << high) - (1 << low))).cast("long"))
        return F.transform(F.lit(turned).cast("array<long>"), lambda t: F.struct(F.lit(table).alias("table"), block.bitwiseXOR(t).alias("bits")))

    return F.concat(*map(keys, range(blocks)))


def signed(bits: int) -> int:
    return bits - ((bits >> 63) << 64)


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 3, blocks: int = 3) -> DataFrame:
    """All pairs (query, fingerprint) at most ``radius`` bits apart, from two tables of column ``fingerprint``.

    Two such fingerprints differ in at most ``radius // blocks`` bits of some
    block.  Each block has a table of all fingerprints, and a query looks for its own
    block and for those with so few bits turned.  Repeated fingerprints give
    one pair.  Fewer ``blocks`` make longer keys, so fewer chance meetings, at the
    price of more lookups for a query.
    """
    keyed = [
        df.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct().select(name, F.explode(block_keys(F.col(name), blocks, flips)).alias("_key"))
        for df, name, flips in ((queries, "query", radius // blocks), (fingerprints, "fingerprint", 0))
    ]
    close = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint"))) <= radius
    # Spark's estimate of the queries' size leaves out how many keys each has, so it would broadcast far too many rows.
    return keyed[0].hint("merge").join(keyed[1], "_key").where(close).select("query", "fingerprint").distinct()


def near_documents(queries: DataFrame, documents: DataFrame, radius: int = NEAR_BITS) -> DataFrame:
    """The documents near each query, from two tables of doc_id and fingerprint (long).

    Returns doc_id (the query's), near_id and distance in bits, one row for
    each fingerprint within ``radius`` bits other than the query's own; near_id
    is the smallest doc_id that has it.
    """
    first = documents.groupBy(F.col("fingerprint").alias("_print")).agg(F.min("doc_id").alias("near_id"))
    pairs = within_radius(queries, documents, radius).where("query <> fingerprint")
    found = pairs.join(first, F.col("fingerprint") == F.col("_print")).select("query", "near_id", F.bit_count(F.col("query").bitwiseXOR(F.col("_print"))).alias("distance"))
    return queries.select("doc_id", F.col("fingerprint").alias("query")).join(found, "query").select("doc_id", "near_id", "distance")


def next_ids(docs: DataFrame, rows_per_file: int = 1 << 15) -> DataFrame:
    """Distinct doc_ids with n_chars (the longest, if an id repeats) and next_id: the following one, after the last the first.

    The ids are stored in ranges; only the ends of ranges meet in one place.
    """
    ids = docs.groupBy("doc_id").agg(F.max("n_chars").alias("n_chars"))
    ranges = docs.count() // rows_per_file + 1
    stored = materialize(ids.repartitionByRange(ranges, "doc_id").sortWithinPartitions("doc_id"), "ordered-ids")
    stored = stored.select("doc_id", "n_chars", F.col("_metadata.file_name").alias("_file"))
    firsts = stored.groupBy("_file").agg(F.min(F.struct("doc_id")).alias("_first"))
    order = Window.orderBy(F.col("_first"))
    everything = Window.partitionBy()
    after = firsts.select("_file", F.coalesce(F.lead("_first").over(order), F.min("_first").over(everything)).alias("_after"))
    inside = Window.partitionBy("_file").orderBy("doc_id")
    follow = F.coalesce(F.lead(F.struct("doc_id")).over(inside), F.col("_after"))
    return stored.join(after, "_file").select("doc_id", "n_chars", follow["doc_id"].alias("next_id"))


def edited_fingerprints(docs: DataFrame, radius: int = NEAR_BITS) -> DataFrame:
    """Fingerprints of all documents and of an edited copy of each.

    The edit replaces the last quarter of the characters by as many from the
    start of the next document.  Returns doc_id, n_chars, edited_sha256,
    fingerprint and edited_fingerprint (16 hexadecimal digits), near_edited and
    near_next (shares of equal bits with the edited copy and the next
    document), and for every hundredth doc_id n_near, the number of other
    fingerprints within ``radius`` bits, and near_id, a document with the nearest
    of them (ties: the smallest doc_id); both are null elsewhere.  ``near_documents`` gives all of them.
    Null texts are empty.  Rows with equal doc_ids give one row each, from one
    of their texts.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = materialize(next_ids(texts.select("doc_id", F.length("text").cast("long").alias("n_chars"))), "next-ids")
    wanted = order.select(F.col("next_id").alias("_from"), F.col("doc_id").alias("_to"), F.floor(F.col("n_chars") / 4).cast("int").alias("_chars"))
    heads = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("_from"))).select("_to", F.expr("substring(text, 1, _chars)").alias("_head"))
    edited = texts.join(heads, F.col("doc_id").eqNullSafe(F.col("_to"))).select(
        "doc_id", "text", F.concat(F.expr("substring(text, 1, length(text) - length(text) div 4)"), "_head").alias("edited")
    )
    both = F.array(F.struct(F.lit(0).alias("version"), term_hashes(F.col("text")).alias("terms")), F.struct(F.lit(1).alias("version"), term_hashes(F.col("edited")).alias("terms")))
    votes = fingerprints(edited.select("doc_id", F.explode(both).alias("_v")).select("doc_id", "_v.*"), ["doc_id", "version"], "terms")
    versions = votes.groupBy(F.col("doc_id").alias("_id")).agg(
        *[F.max(F.when(F.col("version") == v, F.col("fingerprint"))).alias(name) for v, name in ((0, "_own"), (1, "_edited"))]
    )
    digests = edited.groupBy("doc_id").agg(F.min(F.sha2("edited", 256)).alias("edited_sha256"))
    found = digests.join(versions, F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id")
    stored = materialize(found.join(order.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id"), "fingerprints")

    after = stored.select(F.col("doc_id").alias("_after"), F.col("_own").alias("_next"))
    own = stored.select("doc_id", F.col("_own").alias("fingerprint"))
    near = near_documents(own.where("doc_id % 100 = 0"), own, radius)
    near = near.groupBy(F.col("doc_id").alias("_query")).agg(F.count("*").alias("_near"), F.min(F.struct("distance", "near_id"))["near_id"].alias("near_id"))
    return (
        stored.join(after, F.col("next_id").eqNullSafe(F.col("_after")))
        .join(near, F.col("doc_id") == F.col("_query"), "left")
        .select(
            "doc_id", "n_chars", "edited_sha256", written("_own").alias("fingerprint"), written("_edited").alias("edited_fingerprint"),
            likeness(F.col("_own"), F.col("_edited")).alias("near_edited"), likeness(F.col("_own"), F.col("_next")).alias("near_next"),
            F.when(F.col("doc_id") % 100 == 0, F.coalesce("_near", F.lit(0))).alias("n_near"), "near_id",
        )
    )


def written(fingerprint: str) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))
