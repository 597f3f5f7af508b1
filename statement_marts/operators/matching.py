"""Finding configured line items in sheet token streams.

The scan a sheet goes through, from token 3 on (tokens 0-2 are the title
and the two column dates):

* At position i, look for the shortest run of tokens i..j, each normalised
  on its own and joined by single spaces, that equals a configured label of
  the sheet; no token after i may be an amount. The first token may be one
  (labels such as '2024 reserve').
* On a match, emit its indicator with the next two amount tokens after j
  (the text '0' for a missing one) and resume after the second; if fewer
  than two amounts follow, the sheet ends. Without a match, move to i + 1.

As Spark operations:

1. Every token gets its normal form, its amount flag and the next two amount
   tokens after it (v1, v2). Those come from a running 'last non-null' over
   the sheet in reverse order, which is linear in the sheet length.
2. K - 1 look-ahead columns (K = the most words any label has; a label of
   n words spans at most n tokens, since every piece holds a word) give each
   possible start its look-ahead. Only tokens whose words stand together in one
   of their sheet's labels take part, and the starts whose look-ahead spells a
   label are the label candidates.
3. Which candidates the scan accepts depends on the last accepted one, so it
   walks along each sheet's candidates, sorted by start (a few per sheet,
   never the whole token stream).

All steps but the walk work on the row-block partitions laid out by
tokens.flatten_cells, with small per-block tables carrying what crosses a
block boundary. The sheet's labels come with these tables, so no token is
moved to find them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statement_marts.functions.columns import let
from statement_marts.functions.text import is_amount_token, normalize_label

SHEET_KEY = ["file_id", "sheet"]
BLOCK_KEY = ["file_id", "sheet", "block"]
AMOUNT = ["pos", "token", "row", "col"]
FIRST_BODY_POS = 3
# Resume position meaning 'the sheet ends here'.
END_OF_SHEET = 1 << 40
# Texts that are their own normal form, as most cells of a statement are.
PLAIN_NUMBER = "^[0-9]++( [0-9]++)*+$"


def matchable_labels(rules: DataFrame) -> DataFrame:
    """Winning, non-empty rule labels: (file_name, sheet, label_norm, indicator)."""
    return (rules.where(F.col("winner") & (F.col("label_norm") != ""))
            .select("file_name", "sheet", "label_norm", "indicator"))


def sheet_labels(labels: DataFrame) -> DataFrame:
    """(file_name, sheet, _labels, _wording): the labels of each sheet with
    their indicators in one row, and all their wordings in one text, a line
    each with a space around every word, to look words up in."""
    return labels.groupBy("file_name", "sheet").agg(
        F.collect_set(F.struct("label_norm", "indicator")).alias("_labels"),
        F.concat(F.lit("\n "), F.concat_ws(" \n ", F.collect_set("label_norm")), F.lit(" ")).alias("_wording"))


def max_label_words(labels: DataFrame) -> int:
    """K: the largest number of words in a label (1 when there is none)."""
    k = labels.agg(F.max(F.size(F.split("label_norm", " ")))).first()[0]
    return int(k or 1)


def with_amount_lookahead(body: DataFrame) -> DataFrame:
    """Add norm, is_amt and a1/a2: the next two amount tokens after each
    token within its row block, as struct(pos, token, row, col), NULL when
    missing.

    body carries the row block of each token (tokens.flatten_cells). Within
    a block, a running 'last non-null' in descending pos order sees exactly
    the tokens after the current one: the first pass gives every amount its
    own next amount, the second gives every token the next amount together
    with that amount's next one. complete_amounts adds the amounts beyond
    the block, for the rows that need them.
    """
    rev = Window.partitionBy(*BLOCK_KEY).orderBy(F.desc("pos")).rowsBetween(Window.unboundedPreceding, -1)
    df = body.withColumn("is_amt", is_amount_token("token"))
    amount = F.when(F.col("is_amt"), F.struct(*AMOUNT))
    df = df.withColumn("_a", F.last(amount, ignorenulls=True).over(rev))
    pair = F.when(F.col("is_amt"), F.struct(*AMOUNT, F.col("_a").alias("next")))
    df = df.withColumn("_n", F.last(pair, ignorenulls=True).over(rev))
    df = df.withColumns({
        "_a1": F.when(F.col("_n").isNotNull(), F.struct(*[f"_n.{c}" for c in AMOUNT])),
        "_a2": F.col("_n.next"),
    })
    # Taken here, the normal forms needn't be shuffled for the windows above.
    norm = F.when(F.col("token").rlike(PLAIN_NUMBER), F.col("token")).otherwise(normalize_label("token"))
    return df.select(*body.columns, norm.alias("norm"), "is_amt", F.col("_a1").alias("a1"), F.col("_a2").alias("a2"))


# Stands for an amount token in a look-ahead; never equal to a normal form.
AMOUNT_MARK = "\u0000"


def with_next_pieces(tokens: DataFrame, k: int) -> DataFrame:
    """Add _piece, what a token adds to a wrapped label, and _next, the pieces
    of the k - 1 given tokens after it in its block."""
    w = Window.partitionBy(*BLOCK_KEY).orderBy(F.desc("pos"))
    text = F.when(F.col("is_amt"), F.lit(AMOUNT_MARK)).otherwise(F.col("norm"))
    piece = F.struct("pos", text.alias("text"), "row")
    lags = F.array(*[F.lag(piece, d).over(w) for d in range(1, k)]) if k > 1 else F.array().cast("array<struct<pos:int,text:string,row:int>>")
    return tokens.withColumns({"_piece": piece, "_next": F.array_compact(lags)})


def block_summaries(body: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """Add to each block _after and _follow: the first two amount tokens after
    it, and the first pieces of the blocks after it, from every later block's
    own first ones (a small table). No block comes before block 0, so only the
    larger sheets are read for it."""
    first = F.min_by(F.struct("is_amt", F.struct(*AMOUNT).alias("me"), "a1", "a2",
                              F.concat(F.array("_piece"), "_next").alias("head")), F.col("pos"))
    firsts = with_next_pieces(body.where("block > 0"), k).groupBy(*BLOCK_KEY).agg(first.alias("f")).select(
        *BLOCK_KEY, F.col("f.head").alias("_head"),
        F.filter(F.when(F.col("f.is_amt"), F.array("f.me", "f.a1")).otherwise(F.array("f.a1", "f.a2")),
                 lambda x: x.isNotNull()).alias("_first2"))
    later = Window.partitionBy(*SHEET_KEY).orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    return blocks.join(firsts, BLOCK_KEY, "left").select(
        *blocks.columns,
        F.slice(F.array_sort(F.flatten(F.collect_list("_first2").over(later))), 1, 2).alias("_after"),
        F.slice(F.flatten(F.reverse(F.collect_list("_head").over(later))), 1, max(k - 1, 1)).alias("_follow"))


def complete_amounts(rows: DataFrame) -> DataFrame:
    """Replace block-local a1/a2 by the true next two amounts, taking the
    missing ones from _after, the amounts after the row's block."""
    a1 = F.when(F.col("a1").isNotNull(), F.col("a1")).otherwise(F.try_element_at("_after", F.lit(1)))
    a2 = (F.when(F.col("a1").isNull(), F.try_element_at("_after", F.lit(2)))
          .when(F.col("a2").isNull(), F.try_element_at("_after", F.lit(1)))
          .otherwise(F.col("a2")))
    return rows.withColumns({"a1": a1, "a2": a2}).drop("_after")


def label_candidates(body: DataFrame, labels: DataFrame, k: int, blocks: DataFrame | None = None) -> DataFrame:
    """Where a configured label starts, alone or wrapped over up to k tokens.

    body: tokens from pos 3 of the sheets to scan, with file_name and block,
    after with_amount_lookahead. Returns one row per (file_id, sheet, start)
    with the shortest match: end, label_norm, indicator, and the amounts v1,
    v2 and resume position that follow the end. label_row is the row where the
    label ends; v1_row, v1_col, v2_row and v2_col are the amounts' own cells
    (NULL for a missing one).

    blocks (file_id, sheet, block, file_name) may be given when the sheets'
    blocks are known already.

    Only tokens whose words stand together in one of their sheet's labels are
    looked at. Their look-ahead is k - 1 columns taken with lag() over the block
    in descending position, up to the first gap in the positions; where it runs
    past the block, it continues with the first pieces of the later blocks from a
    small per-block table. The tokens inside a label after its start are never
    amounts, so the two amounts after the end are the two after the start: v1
    and v2 come from the start row.
    """
    if blocks is None:
        blocks = body.select(*BLOCK_KEY, "file_name").distinct()
    of_sheet = sheet_labels(labels)

    def worded(before: str) -> Column:
        return F.contains("_wording", F.concat(F.lit(before), F.col("norm"), F.lit(" ")))

    wording = blocks.join(of_sheet.drop("_labels"), ["file_name", "sheet"]).drop("file_name")
    near = (body.select("file_id", "sheet", "block", "pos", "row", "norm", "is_amt", "a1", "a2").join(wording, BLOCK_KEY)
            .where(worded(" ")).withColumn("_begins", worded("\n ")).drop("_wording"))
    known = block_summaries(body, blocks, k).join(of_sheet.drop("_wording"), ["file_name", "sheet"])
    starts = complete_amounts(with_next_pieces(near, k).where("_begins").drop("is_amt", "_piece", "_begins").join(known, BLOCK_KEY))

    def usable(ahead: Column) -> Column:
        """The pieces up to the first amount."""
        stop = F.array_position(F.transform(ahead, lambda p: p["text"] == AMOUNT_MARK), True)
        return F.when(stop == 0, ahead).otherwise(F.slice(ahead, 1, stop.cast("int") - 1))

    def shortest(pieces: Column) -> Column:
        """The label spelled by the fewest pieces, in an array; none if there is none."""
        runs = F.transform(pieces, lambda _, j: F.array_join(F.slice(pieces["text"], 1, j + 1), " "))
        spelled = let(runs, lambda r: F.transform("_labels", lambda x: F.struct(
            F.array_position(r, x["label_norm"]).cast("int").alias("n"), x["label_norm"].alias("label_norm"), x["indicator"].alias("indicator"))))
        best = F.array_min(F.filter(spelled, lambda x: x["n"] > 0))
        return let(best, lambda b: F.when(b.isNotNull(), F.array(F.struct(b.alias("label"), F.get(pieces, b["n"] - 1)["row"].alias("row")))))

    own = F.array(F.struct("pos", F.col("norm").alias("text"), "row"))
    ahead = F.slice(F.concat("_next", "_follow"), 1, k - 1) if k > 1 else F.col("_next")
    following = F.filter(ahead, lambda p, i: p["pos"] == F.col("pos") + i + 1)
    found = let(F.concat(own, let(following, usable)), shortest)
    return (
        # exploded, not filtered: a filter would spell every label twice
        starts.select("file_id", "file_name", "sheet", "pos", "a1", "a2", F.explode(found).alias("b"))
        .select(
            "file_id", "file_name", "sheet", F.col("pos").alias("start"),
            (F.col("pos") + F.col("b.label.n") - 1).alias("end"),
            "b.label.label_norm", "b.label.indicator",
            F.coalesce(F.col("a1.token"), F.lit("0")).alias("v1"),
            F.coalesce(F.col("a2.token"), F.lit("0")).alias("v2"),
            F.coalesce(F.col("a2.pos").cast("long") + 1, F.lit(END_OF_SHEET)).alias("resume"),
            F.col("b.row").alias("label_row"), F.col("a1.row").alias("v1_row"), F.col("a1.col").alias("v1_col"),
            F.col("a2.row").alias("v2_row"), F.col("a2.col").alias("v2_col"),
        )
    )


def select_matches(candidates: DataFrame) -> DataFrame:
    """Replay the left-to-right scan over each sheet's candidates.

    A candidate is accepted when its start is at or after the position the
    last accepted match resumed at; it then consumes its span and its two
    amounts. seq numbers the accepted matches from 0 in scan order. Further
    columns of the candidates are kept.

    Each candidate leads to the first one at or after its resume position, so
    the scan is a walk along these steps: its time grows with the number of
    candidates, of which a sheet has at most one per cell.
    """
    @F.pandas_udf("array<int>")
    def accepted(starts: pd.Series, resumes: pd.Series) -> pd.Series:
        def walk(start: np.ndarray, resume: np.ndarray) -> list[int]:
            following = np.searchsorted(start, resume).tolist()
            at, taken = 0, []
            while at < len(following):
                taken.append(at)
                at = following[at]
            return taken

        return pd.Series([walk(s, r) for s, r in zip(starts, resumes)], dtype=object)

    kept = [c for c in candidates.columns if c not in ("file_id", "file_name", "sheet", "start", "resume")]
    cand = F.struct(F.col("start").cast("long").alias("start"), "resume", *kept)
    per_sheet = candidates.groupBy("file_id", "file_name", "sheet").agg(F.sort_array(F.collect_list(cand)).alias("c"))
    walked = per_sheet.withColumn("_taken", accepted("c.start", "c.resume"))
    return (
        walked.select("file_id", "file_name", "sheet",
                      F.posexplode(F.transform("_taken", lambda i: F.col("c")[i])).alias("seq", "m"))
        .select("file_id", "file_name", "sheet", F.col("seq").cast("int").alias("seq"),
                F.col("m.start").cast("int").alias("start"), *[f"m.{c}" for c in kept])
    )
