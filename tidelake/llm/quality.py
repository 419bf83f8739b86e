"""Document quality rules: one table of thresholds, compiled into Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a an and are as at be but by for from have he in is it not of on or that the this to was we with you "
    "au avec ce dans de des du en est et il la le les mais ne nous ou par pas pour que qui se sur un une vous "
    "als auf aus bei das dem den der die ein eine er es für ich ist mit nicht sich sie und von zu "
    "al como con del el lo los más no para pero por su una y"
).split()

# Ratios a document must keep to: metric -> (least, most); None leaves a side open.
RULES: dict[str, tuple[float | None, float | None]] = {
    "word_length": (2, 14),
    "symbols_per_word": (None, 0.1),
    "stop_word_share": (0.06, None),
    "duplicate_line_share": (None, 0.5),
    "echo_share": (None, 0.25),
}

METRICS = {
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "stop_word_share": "n_stop_words / n_words",
    "duplicate_line_share": "n_dup_lines / n_lines",
    "echo_share": "n_echo_words / n_words",
}

WINDOW = 5
_SPACE = r"[\x20\x09-\x0D]"


def compile_rules(rules: dict[str, tuple[float | None, float | None]] = RULES) -> Column:
    """The names of the rules a row breaks, as one array expression over the counts of :func:`measure`."""
    checks = []
    for name, (least, most) in rules.items():
        value = F.expr(METRICS[name])
        broken = F.lit(False)
        if least is not None:
            broken = broken | (value < least)
        if most is not None:
            broken = broken | (value > most)
        checks.append(F.when(broken, F.lit(name)))
    return F.array_compact(F.array(*checks))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count words, characters, symbols, stop words and repeats of every whole text.

    Words are runs of characters other than ASCII white space.  Besides the id
    column, returns ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_stop_words``, ``n_echo_words``
    (words equal to the one before), ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier line) and ``n_repeat_words``
    (words in five-word windows that the text holds twice or more).  A null text has no words.
    """
    stop_words = ", ".join(f"'{w}'" for w in STOP_WORDS)
    parts = docs.select(
        F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).select(
        id_col, F.expr("regexp_count(text, '[#*$%&|<>]')").alias("n_symbols"),
        F.expr(rf"filter(split(text, r'{_SPACE}+'), w -> w <> '')").alias("words"),
        F.expr(r"filter(split(text, '\n'), line -> btrim(line, ' \t\n\u000b\u000c\r') <> '')").alias("lines"),
    ).withColumn(
        "windows", F.expr(f"""if(size(words) < {WINDOW}, array(), transform(sequence(0, greatest(size(words) - {WINDOW}, 0)),
            i -> xxhash64({', '.join(f'words[i + {k}]' for k in range(WINDOW))})))"""))
    # Only texts with a repeated window are sorted to find where the repeats are.
    found = parts.withColumn("ordered", F.expr("""if(size(array_distinct(windows)) = size(windows), null,
        sort_array(transform(windows, (hash, i) -> struct(hash, i))))"""))
    found = found.withColumn("repeats", F.expr("""sort_array(transform(filter(ordered,
        (x, k) -> x.hash = get(ordered, k - 1).hash or x.hash = get(ordered, k + 1).hash), x -> x.i))"""))
    return found.select(
        id_col,
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.col("n_symbols").cast("bigint"),
        F.expr(f"size(filter(words, w -> w in ({stop_words})))").cast("bigint").alias("n_stop_words"),
        F.expr("size(filter(words, (w, i) -> w = get(words, i - 1)))").cast("bigint").alias("n_echo_words"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.expr(f"""coalesce(aggregate(transform(repeats, (at, k) -> least({WINDOW}, coalesce(get(repeats, k + 1), at + {WINDOW}) - at)),
            0L, (sum, n) -> sum + n), 0L)""").alias("n_repeat_words"))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          rules: dict[str, tuple[float | None, float | None]] = RULES) -> DataFrame:
    """Add to the counts of :func:`measure` whether each document passes.

    ``base_failed`` holds for texts of fewer than 10 words and for those where
    over a fifth of the words lie in repeated windows; ``broken_rules`` names
    the rules of the table that the others break; ``kept`` is true where
    neither applies.  One row per input row; other columns are ignored.
    """
    broken = F.when(F.col("base_failed"), F.array().cast("array<string>")).otherwise(compile_rules(rules))
    return (measure(docs, id_col, text_col)
            .withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))
            .withColumn("broken_rules", broken)
            .withColumn("kept", F.expr("not base_failed and size(broken_rules) = 0")))
