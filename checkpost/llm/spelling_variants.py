"""Grouping rare spellings with the common word that they are one letter away from.

Words are arranged in a trie by how often each group of letters occurs in them,
one group after the other. A letter that is added, lost or replaced raises one
count by one at most and lowers one by one at most. So a word's neighbours lie in
those branches of the trie that a search reaches with a budget of one surplus and
one deficit. The few words of each branch are then compared letter by letter.

A branch ends where few enough words are left to compare them in one task. Words
that no count tells apart, such as strings over two letters, are dealt into blocks
by what is left of them without one letter, which near words have in common.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from checkpost.llm.columns import lower_ascii

#: Letter groups from the root down; every other letter belongs to a last group.
GROUPS = ["e", "t", "n", "o", "a", "h", "r", "i", "s", "du", "lw", "cgm", "bfpvy"]
#: Words that are compared in one task, and the most branches that the top of the trie may have for each group.
BRANCH_WORDS, BRANCHES = 20_000, 10_000
LETTERS = r"([A-Za-zÀ-ÿ]+)"


def count_words(docs: DataFrame, text: str = "text", letters: int = 7, times: int = 2) -> DataFrame:
    """`word` and `n`, its occurrences, for words of at least so many letters that occur at least so often.

    Words are runs of Latin letters, A-Z taken as a-z. Null texts have none.
    """
    words = docs.select(F.explode(F.regexp_extract_all(lower_ascii(F.col(text)), F.lit(LETTERS), F.lit(1))).alias("word"))
    return words.where(F.char_length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= times)


def letter_path(word: Column) -> Column:
    """A word's way through the trie: one hexadecimal digit for each group's count, 15 standing for more too."""
    counts = [F.char_length(word) - F.char_length(F.translate(word, group, "")) for group in GROUPS]
    counts.append(F.char_length(F.translate(word, "".join(GROUPS), "")))
    return F.concat(*[F.hex(F.least(count, F.lit(15))) for count in counts])


def top_of_trie(paths: DataFrame, words: int) -> dict[str, tuple[str, int]]:
    """For each branch with more words than one task compares: the digits that go on from it, and its words.

    There are at most BRANCHES such branches for each group, as the words that one
    task compares grow with the vocabulary beyond that.
    """
    limit = max(BRANCH_WORDS, words // BRANCHES)
    depths = F.explode(F.sequence(F.lit(0), F.length("path")))
    sizes = paths.select("path", "words", depths.alias("depth")).groupBy(F.substring("path", F.lit(1), F.col("depth")).alias("branch"))
    sizes = sizes.agg(F.sum("words").alias("words")).checkpoint()
    large = sizes.where(F.col("words") > limit)
    digits = sizes.where("branch <> ''").groupBy(F.expr("left(branch, length(branch) - 1)").alias("branch")).agg(F.array_join(F.collect_set(F.expr("right(branch, 1)")), "").alias("digits"))
    return {r["branch"]: (r["digits"] or "", r["words"]) for r in large.join(digits, "branch", "left").collect()}


def branches_near(path: str, trie: dict[str, tuple[str, int]]) -> list[str]:
    """The branches that hold words near one with this path, its own included.

    A surplus is spent only after a deficit, so of two near words in different
    branches one looks for the other, not both.
    """
    found, left = [], [("", False, False)]
    while left:
        branch, fewer, more = left.pop()
        if len(branch) == len(path) or branch not in trie:
            found.append(branch)
            continue
        count = int(path[len(branch)], 16)
        for digit in trie[branch][0]:
            change = int(digit, 16) - count
            if change == 0:
                left.append((branch + digit, fewer, more))
            elif change == -1 and not fewer:
                left.append((branch + digit, True, more))
            elif change == 1 and fewer and not more:
                left.append((branch + digit, fewer, True))
    return found


def shorter(word: str) -> set[str]:
    return {word[:i] + word[i + 1 :] for i in range(len(word))}


def open_forms(word: str) -> list[str]:
    """The word with each letter in turn left open."""
    return [f"{word[:i]}?{word[i + 1:]}" for i in range(len(word))]


def block_of(form: str, blocks: int) -> int:
    return zlib.crc32(form.encode()) % blocks if blocks > 1 else 0


def near_pairs(own: list[str], guests: list[str], block: int, blocks: int) -> Iterator[tuple[str, str]]:
    """Pairs of words one letter apart: all pairs of `own` words, and of a guest with one of them.

    Of several blocks, each gives the pairs whose common form belongs to it.
    """
    known, by_form = set(own), {}
    for word in own:
        for form in open_forms(word):
            if block_of(form, blocks) == block:
                by_form.setdefault(form, []).append(word)
    for words, inside in ((own, True), (guests, False)):
        for word in words:
            yield from ((word, rest) for rest in shorter(word) if rest in known and block_of(rest, blocks) == block)
            for form in open_forms(word):
                yield from ((word, other) for other in by_form.get(form, ()) if word != other and (word < other or not inside))


def near_words(words: DataFrame) -> DataFrame:
    """For every word of `words` (`word`, `n`) with near ones: `n_near`, how many, and `form` and `form_n`, the most frequent."""
    words = words.withColumn("path", letter_path(F.col("word")))
    trie = top_of_trie(words.groupBy("path").agg(F.count("*").alias("words")), words.count())
    depth = len(GROUPS) + 1
    crowded = {branch: 1 + size // BRANCH_WORDS for branch, (_, size) in trie.items() if len(branch) == depth}

    @F.pandas_udf("array<string>")
    def places(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        """Where a word takes part: each branch near it, with a block's number."""
        known: dict[str, list[str]] = {}

        def of_word(word: str, path: str) -> list[str]:
            if path not in known:
                known[path] = branches_near(path, trie)
            found = []
            for branch in known[path]:
                blocks = crowded.get(branch, 1)
                forms = {word, *shorter(word), *open_forms(word)} if blocks > 1 else {word}
                found += [f"{branch}/{block}" for block in {block_of(form, blocks) for form in forms}]
            return found

        for names, paths in batches:
            known.clear()
            yield pd.Series([of_word(*row) for row in zip(names, paths)], dtype=object)

    def compare(key: tuple[str], rows: pd.DataFrame) -> pd.DataFrame:
        """How many near words each word has here, and the most frequent of them."""
        branch, block = key[0].split("/")
        counts = dict(zip(rows["word"], rows["n"]))
        own = rows["path"].str.startswith(branch)
        found: dict[str, tuple[int, int, str]] = {}
        for pair in near_pairs(rows["word"][own].tolist(), rows["word"][~own].tolist(), int(block), crowded.get(branch, 1)):
            for word, other in (pair, pair[::-1]):
                near, least, form = found.get(word, (0, 0, ""))
                found[word] = (near + 1, *min((least, form), (-counts[other], other)))
        return pd.DataFrame([(word, near, form, -least) for word, (near, least, form) in found.items()], columns=["word", "n_near", "form", "form_n"])

    placed = words.withColumn("place", F.explode(places("word", "path")))
    found = placed.groupBy("place").applyInPandas(compare, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("least"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.least")).alias("form_n")
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """`word` and `root`, the last form reached from it, for rows of `word` and `form` that don't go in circles."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if not moved.where("moved").take(1):
            return roots


def group_spellings(docs: DataFrame, text: str = "text", letters: int = 7, times: int = 2, ratio: int = 10) -> DataFrame:
    """Every word of the texts with the more common spelling that it is likely a variant of.

    Returns `word`, `form`, `root`, `n`, `n_near` and `form_n`. Near words are one
    letter apart: added, lost or replaced. A word's form is the most frequent near
    word (of equal ones the first in code-point order), if it occurs at least
    `ratio` times as often (more than 1); else null. `root` follows forms to the
    last one; it is the word itself where it has no form. See `count_words` for the
    words; a table without any gives no rows. Other columns are not read.
    """
    words = count_words(docs, text, letters, times).checkpoint()
    near = near_words(words)
    rows = words.join(near, "word", "left").withColumn("known", F.col("form_n") >= ratio * F.col("n")).checkpoint()
    roots = follow_forms(rows.where("known"))
    return rows.join(roots, "word", "left").select(
        "word",
        F.when(F.col("known"), F.col("form")).alias("form"),
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("known"), F.col("form_n")).alias("form_n"),
    )
