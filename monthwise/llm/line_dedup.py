"""Find lines that equal or nearly equal a line of another place, by edit distance.

The longer a line, the more edits it may differ by. If two lines are at most k edits
apart and one holds k + 1 pieces without overlap, the other holds at least one of them
unchanged. A piece starts at a common vowel, so a line is looked up only by its own
pieces, not by all its substrings, and those that no line is indexed by are dropped
before anything is shuffled. Lines with too few pieces, such as short ones or those in
other scripts, are compared with each other by segments at about the same place.
Lines that meet are compared exactly. All steps are column expressions, joins and
aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.sources.storage import ensure_checkpoint_dir

#: Lines from so many characters on may differ by so many edits, or by one for each 20 characters if that is more.
FEW_EDITS = {10: 1, 32: 2}
CHARS_AN_EDIT = 20
#: Up to so many keys (8 bytes each) of lines to compare are sent to all tasks; beyond it the lines are shuffled.
FEW_KEYS = 500_000
#: The bit table of known pieces has so many words of 64 bits, a power of two. With many more pieces it only lets more probes through.
FILTER_WORDS = 1 << 21
#: Pieces of lines start at one of these letters and have so many characters.
VOWELS, PIECE_CHARS = "aeoAEO", 14
#: Beyond so many edits, trying every place of a line takes fewer probes than trying all shifts of each segment.
_MANY_EDITS = 40


def repeated_lines(docs: DataFrame, max_edits: int | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document id with the lines that repeat an earlier line.

    All lines that are not blank take part. ``n_lines`` counts them, ``n_links`` the
    different lines near them (see ``near_lines``). ``copies`` and ``near_copies``
    number the lines (from 0) that equal, or nearly equal, a line that first occurs
    earlier, in the order of document id and line. A null text has no lines. Rows
    with equal ids count as one document, and null ids come first.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lines = _lines(docs, id_column, text_column)
    places = lines.select("doc_id", "line_no", F.xxhash64("line").alias("line"))
    firsts = places.groupBy("line").agg(F.min(F.struct("doc_id", "line_no")).alias("first")).checkpoint()
    links = near_lines(lines.select("line"), max_edits).select("a", "b").checkpoint()
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.join(firsts.withColumnsRenamed({"line": "b", "first": "other"}), "b").groupBy("a").agg(F.count(F.lit(1)).alias("links"), F.min("other").alias("nearest_first"))
    known = firsts.join(near.withColumnRenamed("a", "line"), "line", "left").select(
        "line", "first", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce(F.col("nearest_first") < F.col("first"), F.lit(False)).alias("follows"),
    )
    judged = places.join(known, "line")
    is_copy = F.struct("doc_id", "line_no") > F.col("first")
    found = judged.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("links").alias("n_links"),
        F.sort_array(F.collect_list(F.when(is_copy, F.col("line_no")))).alias("copies"),
        F.sort_array(F.collect_list(F.when(~is_copy & F.col("follows"), F.col("line_no")))).alias("near_copies"),
    )
    ids = docs.select(docs[id_column].alias("id")).distinct()
    none = F.array().cast("array<int>")
    return ids.join(found, ids["id"].eqNullSafe(found["doc_id"]), "left").select(
        F.col("id").alias("doc_id"), *[F.coalesce(name, F.lit(0)).alias(name) for name in ("n_lines", "n_links")], *[F.coalesce(name, none).alias(name) for name in ("copies", "near_copies")],
    )


def near_lines(lines: DataFrame, max_edits: int | None = None) -> DataFrame:
    """Pairs of different lines at most ``max_edits`` apart, each pair once.

    By default, the length of the shorter line decides how many edits are allowed.
    ``lines`` has the column ``line``, without nulls. A pair is given by the hashes
    ``a`` < ``b`` of its lines, with its ``distance``.
    """
    distinct = lines.select("line").distinct().where(_allowed(F.length("line"), max_edits) > 0)
    seeds, probes = _seeds(distinct, max_edits), _probes(distinct)
    met = seeds.withColumnsRenamed({"key": "a", "length": "length_a"}).join(_known(probes, seeds).withColumnRenamed("key", "b"), "piece")
    met = met.where("a <> b").where(F.abs(F.col("length_a") - F.col("length")) <= _allowed(F.least("length_a", "length"), max_edits))
    few = distinct.where((F.size(_pieces()) <= _allowed(F.length("line"), max_edits) + 1) | F.contains("line", F.lit("\n"))).checkpoint()
    pairs = met.select("a", "b").unionByName(_sharing_segments(few, max_edits)).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct().checkpoint()
    if wanted.count() <= FEW_KEYS:
        wanted = F.broadcast(wanted)
    texts = lines.select(F.xxhash64("line").alias("key"), "line").join(wanted, "key", "left_semi").dropDuplicates(["key", "line"]).checkpoint()
    sides = [texts.select(F.col("key").alias(side), F.col("line").alias(f"line_{side}")) for side in ("a", "b")]
    compared = pairs.join(sides[0], "a").join(sides[1], "b")
    allowed = _allowed(F.least(F.length("line_a"), F.length("line_b")), max_edits)
    return compared.withColumn("distance", edit_distance(F.col("line_a"), F.col("line_b"), allowed)).where("distance is not null").select("a", "b", "distance")


def _pieces() -> Column:
    """``line`` cut behind each piece, found from the left without overlap; the last part holds none."""
    return F.split(F.regexp_replace("line", f"(?s)([{VOWELS}].{{{PIECE_CHARS - 1}}})", "$1\n"), "\n")


def _seeds(lines: DataFrame, max_edits: int | None) -> DataFrame:
    """The first pieces of each line, without overlap, one more than edits are allowed."""
    # The outer form keeps Spark from cutting each line a second time to see whether it has parts.
    parts = lines.select(F.xxhash64("line").alias("key"), F.length("line").alias("length"), F.posexplode_outer(_pieces()).alias("number", "part"))
    parts = parts.where((F.col("number") <= _allowed(F.col("length"), max_edits)) & (F.length("part") >= PIECE_CHARS))
    return parts.select("key", "length", F.xxhash64(F.encode(F.substring("part", -PIECE_CHARS, PIECE_CHARS), "UTF-32")).alias("piece"))


def _probes(lines: DataFrame) -> DataFrame:
    """All pieces of each line, overlapping ones too."""
    # At 4 bytes a character, a piece is found by its place without reading the line up to it.
    wide = lines.select(F.xxhash64("line").alias("key"), F.length("line").alias("length"), F.encode("line", "UTF-32").alias("wide"))
    last = F.greatest(F.shiftright(F.length("wide"), 2) - PIECE_CHARS + 1, F.lit(1))
    placed = wide.select("*", F.explode_outer(F.sequence(F.lit(1), last)).alias("place"))
    start = F.col("place") * 4 - 3
    vowels = [F.lit(vowel.encode("utf-32-be")) for vowel in VOWELS]
    return placed.where(F.substring("wide", start, F.lit(4)).isin(*vowels)).select("key", "length", F.xxhash64(F.substring("wide", start, F.lit(4 * PIECE_CHARS))).alias("piece"))


def _known(probes: DataFrame, seeds: DataFrame) -> DataFrame:
    """The probes whose piece may be among the seeds, by a bit table of fixed size that all tasks get."""
    word, bit = F.shiftrightunsigned("piece", 6).bitwiseAND(FILTER_WORDS - 1), F.expr("shiftleft(1L, cast(piece & 63 as int))")
    table = seeds.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return probes.withColumn("word", word).join(F.broadcast(table), "word").where(F.col("bits").bitwiseAND(bit) != 0).drop("word", "bits")


def _sharing_segments(lines: DataFrame, max_edits: int | None) -> DataFrame:
    """Pairs ``a``, ``b`` of different lines that share a segment at about the same place."""
    # At 4 bytes a character, a segment is found by its place without reading the line up to it.
    wide = lines.select(F.xxhash64("line").alias("key"), F.encode("line", "UTF-32").alias("wide"), F.length("line").alias("length"))
    own = F.array(_cut(F.col("length"), max_edits))
    shortest = F.greatest(F.col("length") - _allowed(F.col("length"), max_edits), F.lit(0))
    shorter = F.array_distinct(F.transform(F.sequence(shortest, F.col("length")), lambda length: _cut(length, max_edits)))
    index, probes = [_segments(wide.select("*", F.inline(cuts)).where("edits > 0"), probing) for cuts, probing in ((own, False), (shorter, True))]
    return index.withColumnRenamed("key", "a").join(probes.withColumnRenamed("key", "b"), "segment").where("a <> b").select("a", "b")


def edit_distance(a: Column, b: Column, max_edits: Column | int) -> Column:
    """The edit distance of two texts, or null if it is beyond ``max_edits``."""
    limit = F.lit(max_edits)
    distance = F.when(F.abs(F.length(a) - F.length(b)) <= limit, F.call_function("levenshtein", a, b, limit))
    return F.when(distance >= 0, distance)


def _lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    lines = docs.select(docs[id_column].alias("doc_id"), F.posexplode(F.split(docs[text_column], "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"\S"))


def _allowed(length: Column, max_edits: int | None) -> Column:
    """How many edits a line of this length may differ by."""
    if max_edits is not None:
        return F.lit(max_edits)
    few = [F.when(length >= chars, edits).otherwise(0) for chars, edits in FEW_EDITS.items()]
    return F.greatest(*few, F.floor(length / CHARS_AN_EDIT).cast("int"))


def _cut(length: Column, max_edits: int | None) -> Column:
    """How lines of about this length are cut: ``edits`` + 1 segments of ``size`` characters.

    Lengths with the same first four binary digits share a cut, which suits the
    shortest (``chars``) and allows the edits of the longest.
    """
    step = F.pow(F.lit(2), F.greatest(F.length(F.bin(length)) - 4, F.lit(0))).cast("int")
    chars = length - length % step
    edits = _allowed(chars + step - 1, max_edits)
    return F.struct(chars.alias("chars"), edits.alias("edits"), F.floor(chars / (edits + 1)).cast("int").alias("size"))


def _segments(lines: DataFrame, probing: bool) -> DataFrame:
    """The hashed segments of each line, or all its substrings that can equal a segment of a line with this cut.

    The first half of the segments is placed from the start of the line, the other
    half from its end. Some unchanged segment has at most as many edits before it as
    segments, and likewise after it, which bounds how far it can have moved. Places
    are exploded before they are hashed, since Spark compiles that but not lambdas.
    """
    many, number, size = F.col("edits") > _MANY_EDITS, F.col("number"), F.col("size")
    after = F.col("edits") - number
    start = F.when(many | (number <= after), number * size).otherwise(F.col("length") - (after + 1) * size) + 1
    reach = F.least(number, after) if probing else F.lit(0)
    first, last = start - reach, start + reach
    numbers = F.sequence(F.lit(0), F.col("edits"))
    if probing:
        first, last = F.when(many, 1).otherwise(first), F.when(many, F.greatest(F.col("length") - size + 1, F.lit(1))).otherwise(last)
        numbers = F.when(many, F.array(F.lit(0))).otherwise(numbers)
    placed = lines.select("*", F.explode(numbers).alias("number")).select("*", F.explode(F.sequence(first, last)).alias("place"))
    text = F.substring(F.col("wide"), F.col("place") * 4 - 3, size * 4)
    return placed.select("key", F.xxhash64("chars", F.when(many, -1).otherwise(number), text).alias("segment"))
