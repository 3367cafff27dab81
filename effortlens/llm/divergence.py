"""Quality rules: how far a document's characters and common words are from its language.

Each language (column ``lang``) gets two references, the mean histograms of all its documents: the
shares of seven classes of characters, and the shares of its ``COMMON_WORDS`` most frequent words
and of all other words. A document fails if the Jensen-Shannon distance of either of its own
histograms to the reference is too large. Short texts spread by chance alone, so the word
histogram is drawn towards the reference by ``PRIOR_WORDS`` words, and texts of fewer than
``MIN_WORDS`` words fail outright, as do texts in which most words are repeats.

All work is in built-in functions. Words are counted per task before the shuffle, the most frequent
are chosen in each task first, and texts are never shuffled: the references, one row per
language, are written as a table whose size Spark then knows.

Defined cases: a null text is empty and fails. Documents without a language share one reference.
Repeated rows are judged alike, each with a row of its own. Texts of any length are one row. An
empty table gives no rows. Columns other than doc_id, text and lang are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from effortlens.llm.staging import staged

COMMON_WORDS = 8
MIN_WORDS, PRIOR_WORDS = 50, 50
#: Largest percentage of words in repeated three-word windows.
MAX_REPEATED = 50
#: Largest Jensen-Shannon distances (0 to 1) from the language's characters and common words.
MAX_CHARACTER_DISTANCE, MAX_WORD_DISTANCE = 0.25, 0.2

#: White space between words, as a regular expression.
_SPACE = r"[\\x20\\x09-\\x0D]"
#: Classes of characters besides white space and a-z, each counted in what the ones before it leave; all others are the last.
_CLASSES = ("[A-Z]", "[0-9]", r"[.,;:?!()\\x22\\x27-]", r"[\\x21-\\x7E]")

_WORDS = f"filter(split(text, '{_SPACE}+'), w -> w <> '')"


def _let(value: str, name: str, result: str) -> str:
    """SQL for ``result``, in which ``name`` stands for ``value``, computed once."""
    return f"transform(array({value}), {name} -> {result})[0]"


def _repeated_words(words: str, hashes: str) -> str:
    """SQL for the number of ``words`` in windows of three that the text holds twice or more.

    ``hashes`` are those of all windows. If some are equal, the windows are sorted by 33 bits of the
    hash, and neighbours that share these are compared as text.
    """
    again = "transform(filter({0}, (x, j) -> {1} = {2} OR {1} = {3}), x -> {4})".format
    hashed = f"sort_array(transform({hashes}, (h, i) -> shiftleft(h, 31) + i))"
    alike = again("hs", "shiftright(x, 31)", "shiftright(get(hs, j - 1), 31)", "shiftright(get(hs, j + 1), 31)", "cast(x & 2147483647 AS int)")
    windows = f"sort_array(transform({alike}, i -> struct(concat_ws(' ', {words}[i], {words}[i + 1], {words}[i + 2]) AS w, i AS i)))"
    places = f"sort_array({again('ws', 'x.w', 'get(ws, j - 1).w', 'get(ws, j + 1).w', 'x.i')})"
    covered = "aggregate(ps, named_struct('n', 0L, 'end', 0), (s, p) -> named_struct('n', s.n + p + 3 - greatest(p, s.end), 'end', p + 3), s -> s.n)"
    return f"if(size(array_distinct({hashes})) = size({hashes}), 0L, {_let(hashed, 'hs', _let(windows, 'ws', _let(places, 'ps', covered)))})"


def _distance(histogram: str, reference: str) -> str:
    """SQL for the Jensen-Shannon distance of two arrays of shares."""
    part = "if({0} > 0, {0} * log2(2 * {0} / (p + q)), 0D)".format
    return f"sqrt(greatest(aggregate(zip_with({histogram}, {reference}, (p, q) -> {part('p')} + {part('q')}), 0D, (s, x) -> s + x), 0D) / 2)"


def common_words(documents: DataFrame, n: int = COMMON_WORDS) -> DataFrame:
    """One row per language: lang and ``common``, its ``n`` most frequent words in lower case."""
    words = documents.select("lang", F.explode(F.expr(f"split(lower(text), '{_SPACE}+')")).alias("word")).filter("word <> ''")
    counts = words.groupBy("lang", "word").count()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    top = counts.withColumn("place", place).filter(F.col("place") <= n)
    return top.groupBy("lang").agg(F.sort_array(F.collect_list("word")).alias("common"))


def _measures(documents: DataFrame, common: DataFrame) -> DataFrame:
    """Per document the base counts and the counts of both histograms."""
    known = common.withColumnRenamed("lang", "known")
    texts = documents.join(known, F.col("lang").eqNullSafe(F.col("known")), "left").drop("known")
    texts = texts.withColumn("words", F.expr(_WORDS)).withColumn("lines", F.expr(rf"filter(split(text, '\\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')"))
    texts = texts.withColumn("word_chars", F.expr("length(array_join(words, ''))"))
    rest, counts = "regexp_replace(text, '[a-z\\\\x20\\\\x09-\\\\x0D]+', '')", ["length(text) - word_chars", "word_chars - length(rest0)"]
    for i, characters in enumerate((*_CLASSES, ".")):
        texts = texts.withColumn(f"rest{i}", F.expr(rest))
        rest = f"regexp_replace(rest{i}, '(?s){characters}+', '')"
        counts.append(f"length(rest{i}) - length({rest})")
    texts = texts.withColumn("windows", F.expr("transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) -> xxhash64(w, words[i + 1], words[i + 2]))"))
    # Taking the common words out one by one gives their counts; what is left are all other words.
    step = _let("array_remove(s.rest, w)", "r", "named_struct('rest', r, 'counts', array_append(s.counts, size(s.rest) - size(r)))")
    start = "named_struct('rest', transform(words, w -> lower(w)), 'counts', cast(array() AS array<int>))"
    return texts.selectExpr(
        "doc_id",
        "lang",
        "cast(size(words) AS long) AS n_words",
        "cast(word_chars AS long) AS word_chars",
        "cast(length(rest0) - length(translate(rest0, '#*$%&|<>', '')) AS long) AS n_symbols",
        "cast(size(lines) - size(array_distinct(lines)) AS long) AS n_dup_lines",
        f"{_repeated_words('words', 'windows')} AS n_repeat_words",
        f"array({', '.join(counts)}) AS character_counts",
        f"aggregate(common, {start}, (s, w) -> {step}, s -> array_append(s.counts, size(s.rest))) AS word_counts",
    )


def _mean(column: str, size: int) -> F.Column:
    """The mean of each of the ``size`` entries of an array column."""
    return F.array(*[F.avg(F.get(column, i)) for i in range(size)])


def language_verdicts(
    documents: DataFrame, max_character_distance: float = MAX_CHARACTER_DISTANCE, max_word_distance: float = MAX_WORD_DISTANCE, min_words: int = MIN_WORDS
) -> DataFrame:
    """One row per document: doc_id, counts, distances, base_failed and kept.

    The counts are n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with a
    word that equal an earlier one) and n_repeat_words (words in three-word windows that the text
    holds twice or more).
    """
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), "lang")
    common = staged(common_words(texts), "common-words")
    measured = staged(_measures(texts, common), "document-histograms")
    measured = measured.withColumn("characters", F.expr("transform(character_counts, n -> n / greatest(aggregate(character_counts, 0, (s, m) -> s + m), 1))"))
    shares = F.expr("transform(word_counts, n -> n / n_words)")
    means = measured.filter("n_words > 0").withColumn("word_shares", shares).groupBy(F.col("lang").alias("known")).agg(
        _mean("characters", len(_CLASSES) + 3).alias("usual_characters"), _mean("word_shares", COMMON_WORDS + 1).alias("usual_words")
    )
    # A language may have fewer words than that.
    references = staged(means.withColumn("usual_words", F.expr("filter(usual_words, x -> x IS NOT NULL)")), "language-references")
    judged = measured.join(references, F.col("lang").eqNullSafe(F.col("known")), "left")
    drawn = f"zip_with(word_counts, usual_words, (n, q) -> (n + {PRIOR_WORDS} * q) / (n_words + {PRIOR_WORDS}))"
    judged = judged.withColumn("character_distance", F.expr(_distance("characters", "usual_characters"))).withColumn("word_distance", F.expr(_distance(drawn, "usual_words")))
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    usual = (F.col("character_distance") <= max_character_distance) & (F.col("word_distance") <= max_word_distance)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & F.coalesce(usual, F.lit(False))).alias("kept"), "character_distance", "word_distance",
    )
