"""Turn conversations of different layouts into one chat format, with DataFrame operations only.

Datasets store chats as message lists, prompt and answer columns, or one row per
turn. The nested paths that a layout needs are hashed into a fingerprint. A record has the
first layout whose fingerprint equals that of the same paths as far as the record fills
them, and the layout says how to map it to turns. Turns are then rendered with a template whose
control strings cannot be forged by the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repostlens.sources.tables import read_table

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


@dataclass(frozen=True)
class Layout:
    """A record layout: the paths it must and may fill, and its turns as SQL (an array of role, text).

    Optional columns stand in braces in the SQL; those that a table lacks are null, but for
    the columns that ``table`` names, without which the layout isn't considered.
    """

    required: tuple[str, ...]
    optional: tuple[str, ...]
    turns: str
    table: tuple[str, ...] = ()


def _message(role: str, text: str) -> str:
    return f"IF({text} IS NULL, NULL, named_struct('role', '{role}', 'text', {text}))"


# Roles of the "from" field and what they mean here; other names stay.
_SPEAKERS = "CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.`from` END"
LAYOUTS = (
    # One row per turn, whatever else the table holds.
    Layout(("role",), (), "array(named_struct('role', role, 'text', text))", ("text",)),
    Layout(("messages[].content", "messages[].role"), (),
           "transform(messages, m -> named_struct('role', m.role, 'text', m.content))"),
    Layout(("conversations[].from", "conversations[].value"), (),
           f"transform(conversations, m -> named_struct('role', {_SPEAKERS}, 'text', m.value))"),
    Layout(("prompt",), ("completion", "response", "output"),
           f"array({_message('user', 'prompt')}, "
           f"{_message('assistant', 'coalesce({completion}, {response}, {output})')})"),
    Layout(("instruction",), ("input", "output", "response", "completion"),
           f"array({_message('user', 'concat_ws(chr(10), instruction, {input})')}, "
           f"{_message('assistant', 'coalesce({output}, {response}, {completion})')})"),
    # One row per turn. In a table with both columns, any of them may be null.
    Layout((), ("role", "text"), "array(named_struct('role', {role}, 'text', {text}))"),
    Layout(("text",), ("role",), "array(named_struct('role', {role}, 'text', text))"),
)
_NULL = "CAST(NULL AS string)"
_TURNS = "array<struct<role: string, text: string>>"


def _paths(field: T.StructField) -> list[str]:
    """Nested paths of a column in lower case, with [] for list items."""
    def below(name: str, kind: T.DataType) -> list[str]:
        if isinstance(kind, T.ArrayType):
            return below(f"{name}[]", kind.elementType)
        if isinstance(kind, T.StructType):
            return [p for f in kind for p in below(f"{name}.{f.name}", f.dataType)]
        return [name]
    return [path.lower() for path in below(field.name, field.dataType)]


def _top(path: str) -> str:
    """The column that a path lies in."""
    return path.partition("[]")[0]


def layout_turns(records: DataFrame) -> Column:
    """Turns of each record: an array of (role, text), empty if it fills no column that a layout knows.

    The first layout in ``LAYOUTS`` that a record fits gives all its turns, so other
    columns do no harm. A record with a role in a table with ``role`` and ``text`` is a turn. A table that fits no layout raises ``ValueError``; a record
    that fills known columns and still fits none fails the query.
    """
    present = {p for field in records.schema for p in _paths(field)}
    columns = {f.name.lower(): f for f in records.schema}

    def usable(layout: Layout) -> bool:
        # An optional column of another type holds something that the layout would lose.
        return (present.issuperset(layout.table) and present.issuperset(layout.required or layout.optional)
                and all(p in present or p not in columns for p in layout.optional))

    def filled(name: str) -> Column:
        column = F.col(f"`{columns[name].name}`")
        return F.size(column) > 0 if isinstance(columns[name].dataType, T.ArrayType) else column.isNotNull()

    layouts = [layout for layout in LAYOUTS if usable(layout)]
    if not layouts:
        raise ValueError(f"no chat layout fits the columns {', '.join(records.columns)}")
    known = sorted({_top(p) for layout in LAYOUTS for p in (*layout.required, *layout.optional)} & set(columns))
    names = F.concat_ws(", ", *[F.when(filled(name), name) for name in known])
    turns = F.when(names != "", F.raise_error(F.concat(F.lit("no chat layout fits a record that fills: "), names)).cast(_TURNS)
                   ).otherwise(F.array().cast(_TURNS))
    for layout in reversed(layouts):
        paths = sorted(layout.required)
        found = F.xxhash64(F.concat_ws("\n", *[F.when(filled(_top(path)), path) for path in paths]))
        fits = found == F.xxhash64(F.lit("\n".join(paths)))
        given = {p: p if p in present else _NULL for p in layout.optional}
        turns = F.when(fits, F.expr(layout.turns.format(**given))).otherwise(turns)
    return F.filter(turns, lambda turn: turn.isNotNull())


def escape(text: Column) -> Column:
    r"""Make control strings in a text harmless: ``<|`` becomes ``<\|``, and ``<\|`` becomes ``<\\|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chats(records: DataFrame, conversation: str = "conv_id", turn: str | None = None) -> DataFrame:
    """Render conversations: one row each with ``formatted`` and ``loss_spans``.

    ``conversation`` names the id column; ``turn`` the column that orders the rows of
    one conversation, if its turns are spread over rows. Ties are ordered by role and
    text. ``loss_spans`` lists start and length (code points) of every assistant text
    in ``formatted``, which is what a model learns from.

    Null roles and texts count as empty; repeated rows are repeated turns. An empty
    table gives no rows. The rows of one conversation meet in one task, as they form
    one training example.
    """
    named = records.withColumn("_turns", layout_turns(records))
    number = F.col(turn) if turn else F.lit(0)
    said = named.select(F.col(conversation).alias(conversation), number.alias("_row"), F.posexplode_outer("_turns"))
    said = said.select(
        conversation, "_row", "pos", F.coalesce("col.role", F.lit("")).alias("role"),
        F.coalesce("col.text", F.lit("")).alias("text"))
    head = F.when(F.col("pos").isNull(), "").otherwise(F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)))
    body = escape(F.col("text"))
    drawn = said.select(
        conversation, "_row", "pos", "role", "text", head.alias("head"), body.alias("body"),
        F.concat(head, body, F.when(F.col("pos").isNull(), "").otherwise(F.lit(END))).alias("drawn"))
    order = Window.partitionBy(conversation).orderBy("_row", "pos", "role", "text")
    earlier = F.sum(F.char_length("drawn")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    start = F.coalesce(earlier, F.lit(0)) + F.char_length("head")
    placed = drawn.select(
        conversation, "drawn", F.row_number().over(order).alias("n"),
        F.when(F.col("role") == "assistant", F.struct(start.alias("start"), F.char_length("body").alias("length"))).alias("span"))
    chats = placed.groupBy(conversation).agg(F.array_sort(F.collect_list(F.struct("n", "drawn", "span"))).alias("turns"))
    return chats.select(
        conversation, F.array_join("turns.drawn", "").alias("formatted"),
        F.filter("turns.span", lambda span: span.isNotNull()).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into its turns: an array of (role, text)."""
    pieces = F.filter(F.split(formatted, r"<\|turn\|>"), lambda piece: piece != "")
    return F.transform(pieces, lambda piece: F.struct(
        unescape(F.substring_index(piece, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(piece, TEXT, -1), END, 1)).alias("text")))


def read_loss_text(formatted: str, spans: str) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(spans, lambda span: unescape(
        F.substring(F.col(formatted), (span["start"] + 1).cast("int"), span["length"].cast("int")))), "")


def chat_digests(chats: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Counts and digests of formatted conversations, read back from the formatted text alone."""
    parsed = chats.select(conversation, "formatted", read_turns(F.col("formatted")).alias("turns"),
                          read_loss_text("formatted", "loss_spans").alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed.select(
        conversation, F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
