"""Remove lines that repeat an earlier line of the corpus, exactly or nearly.

A line's tokens are its distinct shingles of five words; a shorter line has its
whole word sequence as its one token, so its copies match.  Two lines match when
the Jaccard similarity of their token sets is at least ``threshold``; of each
match the later line (by ``doc_id``, then line number) goes.

The join is exact and works on filtered prefixes: with all tokens in one global
order, similar lines must share some of their first tokens.  It has two steps.
In the order of their hashes, the first tokens tell which lines can match any
other line; most cannot.  For those that can, whole token sets are listed and
put in a second order, rarest first.  Each is first compared with the earliest
line that shares a prefix token, which settles most of a group of near copies,
and only lines left without a match are compared with the rest.  Lines with
equal sets count as one from the start.

Rarity is counted in a fixed number of buckets.  It decides how much work the
join has, never its result, which is the same for any order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.tables import keep, settle

WORDS = 5
BUCKETS = 1 << 16
HASH_BITS = 57
#: Further prefix tokens: they rule out lines that have only a short passage in common.
MORE = 3
#: A few longs a row, so at most some tens of megabytes go to every executor; larger tables are joined by a shuffle.
MAX_BROADCAST_ROWS = 1_000_000
_SPACE = " \\t\\n\\x0B\\f\\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _small(df: DataFrame) -> DataFrame:
    """A written table, marked for broadcast if it has few rows."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _token_set(line: Column) -> Column:
    """Hashes of the distinct shingles of a line, in ascending order."""
    # ``lower`` would change letters beyond A-Z too.
    plain = F.octet_length(line) == F.char_length(line)
    words = F.split(F.when(plain, F.lower(line)).otherwise(F.translate(line, _UPPER, _UPPER.lower())), f"[{_SPACE}]+")

    def shingles(w: Column) -> Column:
        starts = F.slice(w, 1, F.greatest(F.size(w) - (WORDS - 1), F.lit(1)))
        return F.transform(starts, lambda word, i: F.xxhash64(word, *[F.get(w, i + k) for k in range(1, WORDS)]))

    filled = _with(words, lambda w: F.when((F.get(w, F.lit(0)) == "") | (F.element_at(w, -1) == ""), F.array_remove(w, "")).otherwise(w))
    return F.sort_array(F.array_distinct(_with(filled, shingles)))


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text), ``line_no`` and ``line`` of every line with words."""
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return docs.select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(F.col("line").rlike(f"[^{_SPACE}]"))


def _prefix(tokens: str, threshold: float, more: int = 0) -> Column:
    """The first tokens: two similar sets share one of them at least, and one more for each of ``more`` further tokens."""
    size = F.size(tokens)
    return F.slice(tokens, 1, size - F.ceil(threshold * size - 1e-9).cast("int") + 1 + more)


def _line_sets(docs: DataFrame, threshold: float) -> DataFrame:
    """Every line with a hash of its token set, its prefix, and how many tokens of it a similar set must share."""
    lines = _lines(docs).select("doc_id", "text_key", "line_no", _token_set(F.col("line")).alias("tokens"))
    lines = lines.select("*", F.xxhash64("tokens").alias("set_key"), _prefix("tokens", threshold, MORE).alias("prefix"))
    need = F.size("prefix") - F.size("tokens") + F.ceil(threshold * F.size("tokens") - 1e-9)
    return lines.select("doc_id", "text_key", "line_no", "set_key", need.cast("int").alias("need"), "prefix")


def _shared_tokens(lines: DataFrame) -> DataFrame:
    """``set_key`` and ``shared``, the number of prefix tokens that other sets have in their prefixes too."""
    tokens = lines.select("set_key", F.explode("prefix").alias("token"))
    groups = tokens.repartition("token").groupBy("token").agg(
        F.min("set_key").alias("low"), F.max("set_key").alias("high"), F.count(F.lit(1)).alias("lines")
    )
    groups = keep(groups.where("low != high"), "line_groups")
    # Most groups are two lines, which are known already.
    large = tokens.join(_small(groups.where("lines > 2").select("token")), "token", "left_semi").distinct()
    pairs = groups.where("lines = 2").select(F.explode(F.array("low", "high")).alias("set_key"), "token")
    return pairs.union(large.select("set_key", "token")).groupBy("set_key").agg(F.count(F.lit(1)).alias("shared"))


def _sets(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """``line_set`` and ``tokens``, rarest first, of the numbered sets in ``asked``."""
    asked = _small(asked.select("line_set", "first.*"))
    here = (F.col("l.text_key") == F.col("a.text_key")) & (F.col("l.line_no") == F.col("a.line_no")) & F.col("l.doc_id").eqNullSafe(F.col("a.doc_id"))
    lines = _lines(docs).alias("l").join(asked.alias("a"), here).select("line_set", "line")
    sets = keep(lines.dropDuplicates(["line_set"]).select("line_set", _token_set(F.col("line")).alias("tokens")), "line_token_sets")

    # The binary order of magnitude of each bucket's count goes before the hash.
    bucket = F.pmod("token", F.lit(BUCKETS)).cast("int").alias("bucket")
    counts = dict(sets.select(F.explode("tokens").alias("token")).groupBy(bucket).agg(F.log2(F.count(F.lit(1))).cast("int")).collect())
    ranks = F.split(F.lit(",".join(str(counts.get(k, 0)) for k in range(BUCKETS))), ",").cast("array<long>")

    def key(token: Column) -> Column:
        rank = F.get(ranks, F.pmod(token, F.lit(BUCKETS)).cast("int"))
        return F.shiftleft(rank, HASH_BITS).bitwiseOR(F.shiftrightunsigned(token, 64 - HASH_BITS))

    return sets.select("line_set", F.sort_array(F.transform("tokens", key)).alias("tokens"))


def _matches(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``later`` of the distinct pairs (``later``, ``earlier``) whose sets are similar enough."""
    a = sets.select(F.col("line_set").alias("later"), F.col("tokens").alias("a"))
    b = sets.select(F.col("line_set").alias("earlier"), F.col("tokens").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    similar = common >= threshold * (F.size("a") + F.size("b") - common) - 1e-9
    return pairs.join(a, "later").join(b, "earlier").where(similar).select("later").distinct()


def _near_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """``line_set`` of every token set that is similar to one with a smaller number."""
    tokens = sets.select("line_set", F.size("tokens").alias("n"), F.posexplode(_prefix("tokens", threshold)).alias("at", "token"))
    leads = tokens.groupBy("token").agg(F.min("line_set").alias("lead"), F.count(F.lit(1)).alias("lines")).where("lines > 1")
    shared = keep(tokens.join(leads.select("token", "lead"), "token"), "line_tokens")

    def possible(n1: str, at1: str, n2: str, at2: str) -> Column:
        """Length filter, and positional filter for the first token that two sets share."""
        a, b = F.col(n1), F.col(n2)
        need = threshold / (1 + threshold) * (a + b) - 1e-9
        return (a >= threshold * b - 1e-9) & (b >= threshold * a - 1e-9) & (F.least(a - F.col(at1), b - F.col(at2)) >= need)

    x, lead = shared.where("line_set != lead").alias("x"), shared.where("line_set = lead").alias("y")
    pairs = x.join(lead, "token").where(possible("x.n", "x.at", "y.n", "y.at"))
    pairs = pairs.select(F.col("x.line_set").alias("later"), F.col("y.line_set").alias("earlier")).distinct()
    matched = keep(_matches(pairs, sets, threshold), "line_matches")

    # Lines without a match so far, against all earlier lines of their groups.
    single = shared.join(matched.select(F.col("later").alias("line_set")), "line_set", "left_anti")
    x, y = single.alias("x"), shared.alias("y")
    rest = x.join(y, "token").where(
        (F.col("y.line_set") < F.col("x.line_set")) & (F.col("y.line_set") != F.col("y.lead")) & possible("x.n", "x.at", "y.n", "y.at")
    )
    rest = keep(rest.select(F.col("x.line_set").alias("later"), F.col("y.line_set").alias("earlier")).distinct(), "line_rest")
    return matched.union(_matches(rest, sets, threshold)).select(F.col("later").alias("line_set"))


def repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``text_key`` and ``line_no`` of every line that repeats an earlier one."""
    docs = docs.select("doc_id", "text").where("text is not null")
    lines = keep(_line_sets(docs, threshold), "line_prefixes")
    shared = settle(lambda: _shared_tokens(lines), "line_shares")

    # Sets are numbered in the order of their first lines.
    place = F.struct("doc_id", "line_no", "text_key")
    first = keep(lines.groupBy("set_key").agg(F.min(place).alias("first"), F.first("need").alias("need"), F.count(F.lit(1)).alias("lines")), "line_sets")
    asked = first.join(shared, "set_key").where("shared >= need").select("set_key", "first")
    asked = keep(asked.orderBy("first").withColumn("line_set", F.monotonically_increasing_id()), "asked_lines")
    sets = settle(lambda: _sets(docs, asked), "line_token_order")
    near = settle(lambda: _near_sets(sets, threshold), "near_lines")
    near = asked.join(near, "line_set").select("set_key", F.lit(True).alias("near"))

    # A set of one line that is near no other has nothing to remove.
    known = first.join(near, "set_key", "left").where("near or lines > 1")
    copies = lines.drop("prefix", "need").join(known, "set_key").where(F.col("near").isNotNull() | (place != F.col("first")))
    return copies.select("doc_id", "text_key", "line_no")


def dedup_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Every row of ``docs`` with repeated lines taken out of ``text``, and ``n_removed``, their number.

    Lines without words have no tokens and always stay, as do null and empty
    texts.  Rows that share doc_id and text are one document and keep
    the same lines.  Columns of ``docs`` other than these pass through; one
    named ``n_removed`` is replaced.  No documents, no rows.
    """
    lines_of = F.struct("doc_id", "text_key").alias("key")
    removed = settle(lambda: repeated_lines(docs, threshold).groupBy(lines_of).agg(F.collect_set("line_no").alias("gone")), "repeated_lines")
    if (removed.agg(F.sum(F.size("gone"))).first()[0] or 0) <= MAX_BROADCAST_ROWS:
        removed = F.broadcast(removed)
    columns = [c for c in docs.columns if c != "n_removed"]
    rows = docs.select(F.struct(*columns).alias("row"), F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("key"))
    rows = rows.join(removed, "key", "left")
    lines = F.transform(F.split("row.text", "\n"), lambda line, i: F.when(~F.array_contains("gone", i), line))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(lines, "\n"))
    count = F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone"))
    return rows.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns], count.alias("n_removed"))
