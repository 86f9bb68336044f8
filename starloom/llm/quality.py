"""Quality rules for documents: length and repetition first, then distance from the language's usual make-up.

A document's histograms of character classes and of common words are compared with those of all
documents in its language by Jensen-Shannon distance.  Text that is mostly symbols, digits or
words of another kind lies far from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.scratch import stored

#: Frequent words of each language, compared one by one; all other words count together.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist"],
    "en": ["the", "of", "and", "to", "in", "is", "that", "for", "it", "was"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se", "del", "las"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une"],
}
_SPACE = r"\\x20\\x09-\\x0D"
MIN_WORDS = 50
#: Distance (0 to 1) of character classes beyond which a document is rejected.
MAX_CLASS_DISTANCE = 0.25
#: The same for common words, as a share of the squared distance that a text without any of them has.
MAX_WORD_SHARE = 0.4


def repeated_words(words: str) -> list[tuple[str, str]]:
    """SQL steps that count the words inside any three-word window found at least twice in the text.

    Each window becomes a number: its hash above, its place in the low bits.  Sorted, equal
    windows are neighbours, so the work grows with the text's length and not with its square.
    """
    return [
        ("bits", f"length(bin(size({words})))"),
        (
            "windows",
            f"sort_array(transform(slice({words}, 1, greatest(size({words}) - 2, 0)), (w, i) -> "
            f"shiftleft(xxhash64(w, get({words}, i + 1), get({words}, i + 2)), bits) + i))",
        ),
        (
            "places",
            "sort_array(transform(filter(windows, (c, k) -> "
            "shiftright(c, bits) <=> shiftright(get(windows, k - 1), bits) or "
            "shiftright(c, bits) <=> shiftright(get(windows, k + 1), bits)), "
            "c -> c - shiftleft(shiftright(c, bits), bits)))",
        ),
        (
            "n_repeat_words",
            "aggregate(places, named_struct('last', -3L, 'total', 0L), (a, i) -> "
            "named_struct('last', i, 'total', a.total + least(3L, i - a.last)), a -> a.total)",
        ),
    ]


def measured(docs: DataFrame) -> DataFrame:
    """Per document: the counts that the rules judge, and both histograms."""
    common = "CASE lang " + " ".join(
        f"WHEN '{lang}' THEN array({', '.join(repr(w) for w in words)})" for lang, words in COMMON_WORDS.items()
    )
    steps = [
        ("words", f"filter(split(text, '[{_SPACE}]+'), w -> w != '')"),
        ("lines", f"filter(split(text, '\\n'), line -> line rlike '[^{_SPACE}]')"),
        ("common", common + " ELSE CAST(array() AS array<string>) END"),
        *repeated_words("words"),
        ("found", "filter(transform(words, w -> lower(w)), w -> array_contains(common, w))"),
        ("rest", r"regexp_replace(text, '\\p{L}+', '')"),
        ("marks", rf"regexp_replace(rest, '[{_SPACE}]+', '')"),
        ("signs", r"regexp_replace(marks, '[.,;:!?\\x27\"()-]+', '')"),
        ("digits", r"char_length(signs) - char_length(regexp_replace(signs, '\\p{N}+', ''))"),
    ]
    rows = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    for name, expression in steps:
        rows = rows.withColumn(name, F.expr(expression))
    return rows.select(
        "doc_id",
        "lang",
        F.expr("CAST(size(words) AS long) AS n_words"),
        F.expr("CAST(char_length(array_join(words, '')) AS long) AS word_chars"),
        F.expr("CAST(char_length(signs) - char_length(regexp_replace(signs, '[#*$%&|<>]+', '')) AS long) AS n_symbols"),
        F.expr("CAST(size(lines) - size(array_distinct(lines)) AS long) AS n_dup_lines"),
        "n_repeat_words",
        F.expr(
            "transform(array(char_length(text) - char_length(rest), char_length(rest) - char_length(marks), "
            "char_length(marks) - char_length(signs), digits, char_length(signs) - digits), n -> CAST(n AS double))"
        ).alias("classes"),
        F.expr(
            "concat(transform(common, c -> CAST(size(filter(found, w -> w = c)) AS double)), "
            "array(CAST(size(words) - size(found) AS double)))"
        ).alias("word_counts"),
    )


def distance(p: str, q: str) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms of counts; 0 if either is empty."""
    total = "aggregate({0}, 0D, (a, x) -> a + x)"
    part = "IF({0} > 0, {0} * log2(2 * {0} / ({0} + {1})), 0D)"
    shares = f"zip_with(transform({p}, x -> x / {total.format(p)}), transform({q}, x -> x / {total.format(q)}), "
    sums = shares + f"(x, y) -> {part.format('x', 'y')} + {part.format('y', 'x')})"
    return F.expr(
        f"IF({total.format(p)} > 0 AND {total.format(q)} > 0, sqrt(greatest(0D, {total.format(sums)} / 2)), 0D)"
    )


def word_limit(n_words: str, counts: str, without_common: str) -> Column:
    """Distance of common words beyond which a text of ``n_words`` words is rejected.

    Even a good text lies off the usual make-up by chance, the more the shorter it is: its squared
    distance is then about (kinds of words - 1) / (8 ln 2 ``n_words``).  This comes on top of the share
    of ``without_common``, the distance of a text without common words, so that no text is
    rejected for being short.
    """
    by_chance = f"(size({counts}) - 1) / (8 * ln(2D) * {n_words})"
    return F.expr(f"sqrt({MAX_WORD_SHARE}D * {without_common} * {without_common} + {by_chance})")


def judge_documents(docs: DataFrame) -> DataFrame:
    """Judge every document by the base rules and by its distance from its language.

    Reads ``doc_id``, ``lang`` and ``text``.  Columns: ``doc_id``, ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines equal to an earlier
    one), ``n_repeat_words`` (words in three-word windows found twice or more), ``base_failed``,
    ``kept``, and the two distances.  ``base_failed`` means under 50 words or over half of them
    repeated, which also guards the histograms against short texts.  A null text has no words
    and fails.  A null or unknown language is judged by its characters alone.
    """
    rows = stored(measured(docs), "quality-counts")
    sums = [F.sum(F.get("classes", F.lit(i))).alias(f"c{i}") for i in range(5)]
    sums += [F.sum(F.get("word_counts", F.lit(i))).alias(f"w{i}") for i in range(11)]
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    usual = rows.where(~base_failed).withColumn("lang_key", F.coalesce("lang", F.lit(""))).groupBy("lang_key").agg(*sums)
    usual = usual.select(
        "lang_key",
        F.array(*[f"c{i}" for i in range(5)]).alias("usual_classes"),
        F.filter(F.array(*[f"w{i}" for i in range(11)]), lambda x: x.isNotNull()).alias("usual_words"),
    )
    none_common = "transform(usual_words, (x, i) -> IF(i = size(usual_words) - 1, 1D, 0D))"
    usual = usual.withColumn("without_common", distance(none_common, "usual_words"))
    # One short row per language; stored, its size is known and Spark broadcasts it when small.
    usual = stored(usual, "quality-languages")
    rows = rows.withColumn("lang_key", F.coalesce("lang", F.lit(""))).join(usual, "lang_key", "left")
    rows = rows.withColumns(
        {
            "base_failed": base_failed,
            "class_distance": F.coalesce(distance("classes", "usual_classes"), F.lit(0.0)),
            "word_distance": F.coalesce(distance("word_counts", "usual_words"), F.lit(0.0)),
        }
    )
    near = (F.col("class_distance") <= MAX_CLASS_DISTANCE) & (
        F.col("word_distance") <= word_limit("n_words", "word_counts", "without_common")
    )
    return rows.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & near).alias("kept"),
        "class_distance",
        "word_distance",
    )
