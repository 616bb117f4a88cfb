"""Quality rules: in-text repetition, and lines that a host repeats across documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rockledger.llm.rows import WHITE_SPACE, WHITE_SPACE_CHARS, keyed_rows, let, text_key, text_or_empty
from rockledger.session import checkpoint_root

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: A line is boilerplate of its host if more different texts hold it than this number and than the cube root of the
#: host's texts. So a heading that some texts share stays, and a menu can't hide in a large host.
MAX_LINE_TEXTS = 10
#: A document is depleted if less than this share of its words is left.
MIN_WORDS_LEFT = 0.25


KEYS = ["doc_id", "text_key", "source"]


def _row_keys() -> list[Column]:
    return [F.col("doc_id"), text_key().alias("text_key"), F.coalesce("source", F.lit("")).alias("source")]


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space."""
    return let(
        F.btrim(text, F.lit(WHITE_SPACE_CHARS)),
        lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, WHITE_SPACE)),
    )


def repeated_window_words(words: Column, width: int = WINDOW_WORDS) -> Column:
    """How many words lie in a window of `width` words that occurs more than once.

    Windows are compared by 64-bit hash. Only texts with a repeated window pay
    for finding its places.
    """

    def places(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            placed,
            lambda s: F.filter(
                F.transform(
                    s,
                    lambda e, j: F.when(
                        F.coalesce(F.get(s, j - 1).h == e.h, F.lit(False))
                        | F.coalesce(F.get(s, j + 1).h == e.h, F.lit(False)),
                        e.i,
                    ),
                ),
                lambda i: i.isNotNull(),
            ),
        )
        return F.sort_array(repeated)

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda p, j: F.least(F.coalesce(F.get(starts, j + 1) - p, F.lit(width)), F.lit(width))),
            F.lit(0).cast("long"),
            lambda n, step: n + step,
        )

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(places(hashes), covered)
        )

    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - (width - 1)), lambda i: F.xxhash64(F.slice(words, i, width))
    )
    return F.when(F.size(words) <= width, F.lit(0).cast("long")).otherwise(let(windows, count))


def normalised_line(line: Column) -> Column:
    """A line as it is compared across documents: lower case, single spaces."""
    return F.lower(F.regexp_replace(F.btrim(line, F.lit(WHITE_SPACE_CHARS)), WHITE_SPACE, " "))


def text_measures(documents: DataFrame) -> DataFrame:
    """Per row: doc_id, text_key, source and counts of words, symbols and repeats.

    Everything is computed from the row's own text, without a shuffle.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE_CHARS)) != "")
    split = documents.select(
        *_row_keys(),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.inline(F.array(F.struct(words_of(text).alias("words"), lines.alias("lines")))),
    )
    return split.select(
        *KEYS,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"),
    )


def hashed_lines(documents: DataFrame) -> DataFrame:
    """One row per line that is not blank, whatever its length: keys, line number, hash, words.

    The rows are stored once, so that no text is split and normalised again where they are used.
    """
    checkpoint_root(documents.sparkSession)
    lines = documents.select(*_row_keys(), F.posexplode(F.split(text_or_empty(), "\n")).alias("line_no", "line"))
    normal = lines.select(
        *KEYS,
        "line_no",
        F.inline(
            F.transform(
                F.array(normalised_line(F.col("line"))),
                lambda line: F.struct(F.xxhash64(line).alias("hash"), F.size(F.split(line, " ")).alias("words"), (line == "").alias("blank")),
            )
        ),
    )
    return normal.filter("NOT blank").drop("blank").checkpoint()


def boilerplate_lines(lines: DataFrame) -> DataFrame:
    """The (source, hash) of lines that too many different texts of one source hold.

    Copies of a text count once. Lines are first made distinct per text, so a
    line that all documents of a large source share spreads over all tasks.
    """
    texts = lines.select("source", "text_key").distinct().groupBy("source").agg(F.cbrt(F.count("*")).alias("limit"))
    return (
        lines.select("source", "text_key", "hash")
        .distinct()
        .groupBy("source", "hash")
        .agg(F.count("*").alias("line_texts"))
        .filter(F.col("line_texts") > MAX_LINE_TEXTS)
        .join(texts, "source")
        .filter("line_texts > limit")
        .select("source", "hash")
    )


def judge_documents(documents: DataFrame) -> DataFrame:
    """Measure every document and decide whether it stays.

    A document fails the base rules with fewer than 10 words, or when over 20 %
    of its words lie in repeated five-word windows. Of the others, those go that
    keep less than a quarter of their words once the lines that their source
    repeats across documents are taken out. NULL texts count as empty (and fail),
    a NULL source as the empty name; repeated rows get equal verdicts; an empty
    table gives no rows.

    Returns doc_id, text_key, source, the counts, base_failed, kept and `removed`,
    the hashes of the document's boilerplate lines.
    """
    lines = hashed_lines(documents)
    found = (
        lines.join(boilerplate_lines(lines), ["source", "hash"], "left_semi")
        .groupBy(*KEYS)
        .agg(F.collect_set(F.struct("line_no", "hash", "words")).alias("found"))
        .select(
            *(F.col(k).alias(f"of_{k}") for k in KEYS),
            F.array_distinct("found.hash").alias("removed"),
            F.aggregate("found.words", F.lit(0), lambda n, w: n + w).alias("lost"),
        )
    )
    same = F.col("doc_id").eqNullSafe(F.col("of_doc_id"))
    same = same & (F.col("text_key") == F.col("of_text_key")) & (F.col("source") == F.col("of_source"))
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    kept = ~failed & (left >= F.col("n_words") * MIN_WORDS_LEFT)
    return (
        text_measures(documents)
        .join(found, same, "left")
        .withColumns({"base_failed": failed, "kept": kept})
        .drop("lost", *(f"of_{k}" for k in KEYS))
    )


def clean_documents(documents: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns and without boilerplate lines.

    Where lines were taken out, `n_chars` (if there is such a column) follows the text.
    """
    changes = (
        judge_documents(documents)
        .filter(~F.col("kept") | F.col("removed").isNotNull())
        .select(
            F.col("doc_id").alias("judged_id"),
            F.col("text_key").alias("judged_text"),
            F.col("source").alias("judged_source"),
            "kept",
            "removed",
        )
        .distinct()
    )
    same = F.col("row_id").eqNullSafe(F.col("judged_id")) & (F.col("row_text") == F.col("judged_text"))
    same = same & (F.coalesce("row.source", F.lit("")) == F.col("judged_source"))
    stay = keyed_rows(documents).join(changes, same, "left").filter(F.coalesce("kept", F.lit(True)))

    def stays(line: Column) -> Column:
        return ~F.array_contains("removed", F.xxhash64(normalised_line(line)))

    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.filter(F.split("row.text", "\n"), stays), "\n")
    )
    stay = stay.withColumn("new_text", text)
    new = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return stay.select(
        *(
            F.when(F.col("removed").isNull(), F.col(f"row.`{c}`")).otherwise(new[c]).alias(c)
            if c in new
            else F.col(f"row.`{c}`")
            for c in documents.columns
        )
    )
