"""Removal of lines that recur across documents, by their templates.

Lines are parsed the way log messages are, down a tree of fixed depth: by
token count, then by leading tokens, tokens with a digit standing for any
value. Lines that are then equal count as one kind, which stays in its first
document. Most kinds are alone in their leaf of the tree and need no more work.

Below a shared leaf, the rest of a line is cut into more runs than it may have
variable tokens, so that lines that differ in few tokens agree on some runs.
Such runs are a template with everything else variable. The kinds of a template
are compared token by token, each with those of earlier documents: with the
first, then with the next few, then with ever more, until one matches.

A line that matches one of an earlier document is lost; what it matches
stays there, unless it repeats a still earlier one.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statement_marts.llm.storage import stored
from statement_marts.functions.columns import let
from statement_marts.llm.text import SPACE, documents, has_word, rows_where

# Lines of fewer tokens than MANY are told apart by two of RUNS runs, as one
# would be a few common words; longer ones by one run of about four tokens. If a
# quarter of the tokens differ, rounded up, so many runs still agree.
RUNS, MANY = 7, 20
LEADING, MIN_TOKENS = 2, 8
# Leaves known to be few enough to send to every task, at 8 bytes each.
LEAVES_TO_SEND = 2_000_000
# In each round, a kind is compared with so many times more earlier ones.
MORE = 8


def line_words(content: str) -> Column:
    """The words of a line, one with a digit being '0' in lines of MIN_TOKENS
    or more: a few words that differ in a number say something else."""
    line = F.btrim(content, F.lit(SPACE))
    long_with_digit = line.rlike("[0-9]") & line.rlike(f"^([^ \t-\r]+[ \t-\r]+){{{MIN_TOKENS - 1}}}[^ \t-\r]")
    line = F.when(long_with_digit, F.regexp_replace(line, "[^ \t-\r]*[0-9][^ \t-\r]*", "0")).otherwise(line)
    return F.when(line.rlike("[\t-\r]|  "), F.split(line, "[ \t-\r]+")).otherwise(F.split(line, " "))


def parsed_lines(docs: DataFrame) -> DataFrame:
    """Every line that isn't blank: doc_id, text_hash, line (its place),
    content, n_words, kind (equal for lines that count as equal) and leaf."""
    lines = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id"), F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line", "content"),
    ).where(has_word(F.col("content")))
    words = lines.select("*", line_words("content").alias("words"))
    return words.select(
        "doc_id", "text_hash", "line", "content", F.size("words").alias("n_words"), F.xxhash64("words").alias("kind"),
        F.xxhash64(F.size("words"), F.slice("words", 1, LEADING)).alias("leaf"))


def templates(words: Column, leaf: Column) -> Column:
    """The templates of a line, from its runs of words after the leading ones."""
    n_words = F.size(words)
    rest, n_runs = n_words - LEADING, F.greatest(F.lit(RUNS), F.floor(n_words / 4).cast("int") + 2)

    def run(k: Column) -> Column:
        start, end = (F.floor(rest * at / n_runs).cast("int") for at in (k, k + 1))
        return F.xxhash64(leaf, k, F.slice(words, start + LEADING + 1, end - start))

    runs = F.transform(F.sequence(F.lit(0), n_runs - 1), run)
    in_pairs = let(runs, lambda r: F.array(*[F.xxhash64(r[i], r[j]) for i, j in combinations(range(RUNS), 2)]))
    return F.when(n_words < MANY, in_pairs).otherwise(runs)


def kinds_to_compare(lines: DataFrame) -> DataFrame:
    """kind, first_doc, tokens (a short hash of each) and templates of the long
    lines whose leaf holds another kind, in another document."""
    kinds = lines.where(F.col("n_words") >= MIN_TOKENS).groupBy("leaf", "kind").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    leaves = stored(kinds.groupBy("leaf").agg(F.count("*").alias("kinds"), F.min("first_doc").alias("first_doc"), F.max("last_doc").alias("last_doc"))
                    .where("kinds > 1 AND first_doc < last_doc").select("leaf"), "shared-leaves")
    few = leaves.count() <= LEAVES_TO_SEND
    sharing = lines.where(F.col("n_words") >= MIN_TOKENS).join(F.broadcast(leaves) if few else leaves, "leaf", "left_semi")
    words = sharing.groupBy("leaf", "kind").agg(F.min("doc_id").alias("first_doc"), F.min("content").alias("content")).select(
        "leaf", "kind", "first_doc", line_words("content").alias("words"))
    return words.select(
        "kind", "first_doc",
        F.transform("words", lambda w: (F.pmod(F.xxhash64(w), F.lit(1 << 16)) - (1 << 15)).cast("short")).alias("tokens"),
        templates(F.col("words"), F.col("leaf")).alias("templates"))


def varied_kinds(kinds: DataFrame, min_equal: float) -> DataFrame:
    """The kinds that match another kind of an earlier document."""
    order = Window.partitionBy("template").orderBy("first_doc", "kind")
    ranked = stored(kinds.select("kind", "first_doc", F.explode("templates").alias("template")).withColumn("rank", F.row_number().over(order)), "template-kinds")
    last = ranked.agg(F.max("rank")).first()[0] or 0
    found = kinds.select("kind").limit(0)
    start, size = 1, 1
    while start < last:
        earlier = ranked.where(F.col("rank").between(start, start + size - 1)).select("template", F.col("kind").alias("other"), F.col("first_doc").alias("other_doc"))
        pairs = (
            ranked.where(F.col("rank") > start).join(found, "kind", "left_anti").join(earlier, "template")
            .where("other_doc < first_doc").select("kind", "other").distinct()
        )
        compared = pairs.join(kinds.select("kind", "tokens"), "kind").join(
            kinds.select(F.col("kind").alias("other"), F.col("tokens").alias("other_tokens")), "other")
        equal = F.size(F.filter(F.zip_with("tokens", "other_tokens", lambda a, b: a == b), lambda same: same))
        matching = compared.where(equal >= F.floor(F.size("tokens") * min_equal)).select("kind").distinct()
        found = stored(found.unionByName(matching), "varied-kinds")
        start, size = start + size, size * MORE
    return found


def recurring_lines(docs: DataFrame, min_equal: float = 0.75) -> DataFrame:
    """The lines to drop: doc_id, text_hash and lines, an array of places.

    min_equal is the share of tokens, rounded down to whole ones, in which a
    line must agree with that of an earlier document. No match is lost for a
    share of 0.75 or more.
    """
    lines = stored(parsed_lines(docs), "lines")
    varied = varied_kinds(stored(kinds_to_compare(lines), "line-kinds"), min_equal).withColumn("varied", F.lit(True))
    repeated = lines.groupBy("kind").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).join(varied, "kind", "left")
    recurring = repeated.where("varied OR first_doc < last_doc").select("kind", "first_doc", "varied")
    return (
        lines.select("kind", "doc_id", "text_hash", "line").join(recurring, "kind").where("varied OR doc_id > first_doc")
        .groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("lines"))
    )


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """Judge every row of docs, which needs the columns doc_id and text.

    Returns the input row as the struct 'row' with n_lines, n_dropped and
    clean_text, the text without the lines that recur.

    Documents are told apart by doc_id: rows that share one count as one
    document. A null text stays null and has no lines; a row without doc_id
    is left as it is and makes no line recur. Lines are compared within the
    whole table, so an empty one gives an empty result. Further columns,
    whatever their names, stay inside 'row'.
    """
    drops = recurring_lines(docs.select("doc_id", "text")).select(
        F.col("doc_id").alias("drop_id"), F.col("text_hash").alias("drop_hash"), F.col("lines").alias("drops"))
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(
        drops, (F.col("row.doc_id") == F.col("drop_id")) & (F.xxhash64("row.text") == F.col("drop_hash")), "left")
    clean_text = let(F.split("row.text", "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("drops")), lambda at: lines[at]), "\n"))
    return joined.select(
        "row",
        F.coalesce(F.size(F.split("row.text", "\n")), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("drops"), F.lit(0)).alias("n_dropped"),
        F.when(F.col("drops").isNull(), F.col("row.text")).otherwise(clean_text).alias("clean_text"),
    )


def without_recurring_lines(docs: DataFrame) -> DataFrame:
    """docs without their recurring lines, in the same columns.

    Documents that lose every line they have are left out; n_chars, where
    there is such a column, follows the text.
    """
    row = F.col("row").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("clean_text").cast(docs.schema["n_chars"].dataType))
    left = (F.col("n_dropped") == 0) | (F.trim("clean_text") != "")
    return rows_where(drop_recurring_lines(docs), left, row)


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its recurring lines counted and removed."""
    return drop_recurring_lines(documents(spark, folder)).select("row.doc_id", "n_lines", "n_dropped", "clean_text")
