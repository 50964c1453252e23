"""Line deduplication: of lines that are equal, or equal but for one or two edits, the first stays.

A segment-partition join for the edit distance. In lines of many words an edit
adds, removes or replaces a word, in others a character. A line is cut into one
segment more than it may have edits, so near lines share a segment and meet in
its list. As edits shift what follows them, and change the length, a line also
looks into the lists of shorter lines and of segments a little to the side.
Lines that meet are compared by banded edit distance.

In a list all lines are first compared with the one that has most copies, which
settles most variants of one line. The others differ from it in several
places, and lines near them must share some of these differences. So large
lists are dealt by such differences, and only what meets again is compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtables.llm.shared import remove_folder, write_and_reread
from flowtables.operators.keyed import broadcast_if_small
from flowtables.operators.similarity import connected_components
from flowtables.session import new_run_folder

MIN_CHARS = 20  # in shorter lines a small change often makes another word, so they must be equal
MIN_WORDS = 20  # lines from here on are compared word by word
EDITS = 2  # most edits between near lines
TWO_EDITS_FROM = 40  # characters; shorter lines may differ in one
LISTED_WORDS = 12  # words of a segment that name its list
SMALL_LIST = 30  # members up to which a list is not dealt any further

# Where near lines can have a segment in common: the segment, by how much the line
# is longer than the other one, and by how much the segment is shifted in it.
PROBES = [(part, longer, shift) for longer in range(EDITS + 1) for part in range(EDITS + 1)
          for shift in range(max(-part, longer - EDITS + part), min(part, longer + EDITS - part) + 1)]


def _segments(lines: DataFrame) -> DataFrame:
    """``(hash, by_word, key, own)``: the lists of each line in ``col``; ``own`` are those of its own segments.

    Lines of about ``MIN_WORDS`` words are listed by word and by character.
    Of a segment of many words the first ones name the list.
    """
    probes = F.array(*(F.struct(*(F.lit(value).alias(name) for name, value in zip(("part", "longer", "shift"), probe)))
                       for probe in PROBES))

    def listed(probe: Column) -> Column:
        size = F.col("size") - probe["longer"]
        start, end = (F.floor(size * part / (EDITS + 1)).cast("int") for part in (probe["part"], probe["part"] + 1))
        first, length = F.greatest(start + probe["shift"], F.lit(0)) + 1, F.greatest(end - start, F.lit(0))
        segment = F.when(F.col("by_word"), F.xxhash64(F.slice("words", first, F.least(length, F.lit(LISTED_WORDS))))
                         ).otherwise(F.xxhash64(F.substring("col", first, length)))
        return F.struct(F.xxhash64("by_word", size, probe["part"], segment).alias("key"),
                        ((probe["longer"] == 0) & (probe["shift"] == 0)).alias("own"))

    count = F.size("words")
    by_word = F.when(count >= MIN_WORDS, F.struct(F.lit(True).alias("by_word"), count.alias("size"), F.transform(
        "words", lambda word: F.xxhash64(word)).alias("words"), F.lit("").alias("col")))
    by_char = F.when(count < MIN_WORDS + EDITS, F.struct(F.lit(False).alias("by_word"), F.char_length("col").alias("size"),
                                                         F.array().cast("array<bigint>").alias("words"), F.col("col")))
    return (lines.select("col", F.xxhash64("col").alias("hash"), F.split("col", " ").alias("words"))
            .select("hash", F.explode(F.array_compact(F.array(by_word, by_char))).alias("cut")).select("hash", "cut.*")
            .select("hash", "by_word", F.explode(F.transform(probes, listed)).alias("list")).select("hash", "by_word", "list.*"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _word_codes(line: Column) -> Column:
    """The line with one character for each word, drawn from a million by the word's hash."""
    code = lambda word: F.lpad(F.hex(F.pmod(F.xxhash64(word), F.lit(1 << 20)) + (1 << 16)), 8, "0")
    return F.decode(F.unhex(F.array_join(F.transform(F.split(line, " "), code), "")), "UTF-32")


def _near(x: str, y: str, by_word: str) -> Column:
    most = F.when(F.col(by_word) | (F.greatest(F.char_length(x), F.char_length(y)) >= TWO_EDITS_FROM), EDITS).otherwise(1)
    return F.levenshtein(x, y, EDITS).between(0, most)  # -1 if they are further apart


def _differences(line: str, other: str) -> Column:
    """Hashes under which lines near ``line`` meet it, from the pairs of neighbouring units that ``other`` lacks.

    An edit changes two such pairs. So of those that two near lines have, in
    one order, the first few have one in common, unless both lines have few.
    """
    def pairs(text: str) -> Column:
        return _with(F.split(text, ""), lambda units: F.zip_with(units, F.slice(units, 2, F.size(units)),
                                                                 lambda a, b: F.xxhash64(a, b)))
    most = 2 * EDITS
    return _with(F.array_sort(F.array_except(pairs(line), pairs(other))), lambda found: F.concat(
        F.slice(found, 1, most + 1), F.when(F.size(found) <= most, F.array(F.lit(0).cast("bigint")))
        .otherwise(F.array().cast("array<bigint>"))))


def near_lines(lines: DataFrame, lists: DataFrame, scratch: str) -> DataFrame:
    """``(a, b)`` links between the hashes of near lines in table ``lines``.

    ``lines`` has distinct ``(hash, line, copies)`` rows, and ``lists`` their
    ``(key, by_word, hash)`` from :func:`_segments`. The links connect all lines
    that a chain of near lines connects; not every such pair has a link of its
    own. Tables in between are written to the folder ``scratch``.
    """
    coded = lines.select("hash", "copies", "line", F.when(F.size(F.split("line", " ")) >= MIN_WORDS, _word_codes(F.col("line")))
                         .alias("words"))
    members = lists.join(coded, "hash").select(
        "key", "by_word", "hash", "copies", F.when(F.col("by_word"), F.col("words")).otherwise(F.col("line")).alias("code"))
    members = write_and_reread(members, "members", scratch)
    hubs = members.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.max(F.struct("copies", "hash", "code")).alias("hub"))
    members = members.join(hubs, "key").select("key", "by_word", "hash", "code", "members",
                                               F.col("hub.hash").alias("hub"), F.col("hub.code").alias("hub_code"))
    members = write_and_reread(members.withColumn("settled", _near("code", "hub_code", "by_word")), "compared-members", scratch)
    to_hub = members.where("settled and hash <> hub").select(F.col("hash").alias("a"), F.col("hub").alias("b"))

    # What is not near the hub may still be near another member.
    unsettled = members.where("not settled").select("key").distinct()
    parts = F.when(F.col("members") > SMALL_LIST, _differences("code", "hub_code")).otherwise(F.array(F.lit(0).cast("bigint")))
    parts = members.join(unsettled, "key").select("key", "by_word", "hash", "code", "settled", F.explode(parts).alias("part"))
    parts = write_and_reread(parts, "parts", scratch)
    x, y = parts.where("not settled").alias("x"), parts.alias("y")
    pair = ((F.col("x.key") == F.col("y.key")) & (F.col("x.part") == F.col("y.part"))
            & (F.col("y.settled") | (F.col("x.hash") < F.col("y.hash"))) & _near("x.code", "y.code", "x.by_word"))
    return to_hub.unionByName(x.join(y, pair).select(F.col("x.hash").alias("a"), F.col("y.hash").alias("b"))).distinct()


def drop_repeated_lines(df: DataFrame, key: str, text: str, min_chars: int = MIN_CHARS) -> DataFrame:
    """``df`` without repeated and nearly repeated lines in ``text``, and with
    ``n_lines`` (before) and ``n_dropped`` added.

    Equal lines, and lines that chains of near lines connect, form a group;
    only its first line stays, in order of ``key`` and place. Lines of fewer
    than ``min_chars`` characters have to be equal. Blank lines always stay, as
    they only part others. Every row stays: a text without lines left is
    empty, a null one stays null and has no lines. Rows equal in key and text
    are treated alike. Columns named like the two are replaced.
    """
    docs = df.withColumn("__doc", F.xxhash64(text))
    lines = (docs.select(F.col(key).alias("id"), F.col("__doc").alias("doc"), F.posexplode(F.split(text, "\n")))
             .where(F.col("col").rlike(r"\S")))
    scratch = new_run_folder(df.sparkSession, "line-dedup")
    places = write_and_reread(
        lines.select(F.struct("id", "doc", "pos").alias("place"), F.xxhash64("col").alias("hash")), "lines", scratch)

    # Lines that share a list with another one; only their texts are fetched.
    in_list = Window.partitionBy("key")
    lists = (_segments(lines.where(F.char_length("col") >= min_chars))
             .withColumns({"least": F.min("hash").over(in_list), "most": F.max("hash").over(in_list),
                           "owned": F.max("own").over(in_list)})
             .where("owned and least <> most").select("key", "by_word", "hash").distinct())
    lists = write_and_reread(lists, "lists", scratch)
    wanted = broadcast_if_small(lists.select(F.col("hash").alias("__hash")).distinct())
    texts = (lines.select("col", F.xxhash64("col").alias("hash")).join(wanted, F.col("hash") == F.col("__hash"), "left_semi")
             .groupBy("hash").agg(F.min("col").alias("line"), F.count(F.lit(1)).alias("copies")))
    links = write_and_reread(near_lines(write_and_reread(texts, "near-lines", scratch), lists, scratch), "links", scratch)
    linked = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    groups = connected_components(linked, links)

    first = places.groupBy("hash").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    first = first.join(groups, F.col("hash") == F.col("node"), "left").withColumn("label", F.coalesce("label", "hash"))
    kept = first.groupBy("label").agg(F.min("first").alias("kept"), F.sum("n").alias("n")).where("n > 1")
    kept = first.select("hash", "label").join(kept, "label").select("hash", "kept")
    dropped = (places.select("hash", "place").join(kept, "hash").where("place <> kept")
               .groupBy(F.col("place.id").alias("__id"), F.col("place.doc").alias("__of"))
               .agg(F.collect_set("place.pos").alias("__dropped")))
    dropped = write_and_reread(dropped, "dropped-lines")
    remove_folder(df.sparkSession, scratch)

    all_lines = F.split(text, "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), "__dropped")
    left = F.array_join(F.transform(stay, lambda i: F.col("__lines")[i]), "\n")
    return (docs.join(dropped, F.col(key).eqNullSafe(F.col("__id")) & (F.col("__doc") == F.col("__of")), "left")
            .withColumn("__lines", all_lines)
            .withColumns({text: F.when(F.col("__dropped").isNull(), F.col(text)).otherwise(left),
                          "n_lines": F.coalesce(F.size("__lines"), F.lit(0)).cast("bigint"),
                          "n_dropped": F.coalesce(F.size("__dropped"), F.lit(0)).cast("bigint")})
            .drop("__id", "__of", "__doc", "__lines", "__dropped"))
