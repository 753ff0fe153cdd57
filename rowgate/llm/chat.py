"""Chat records of many layouts as turns, and turns as one text with marked turns and a loss mask."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MessageList(NamedTuple):
    """A layout that keeps its turns in a list of objects."""

    name: str
    items: str
    role: str
    text: str
    roles: tuple[tuple[str, str], ...] = ()

    def field_paths(self) -> tuple[tuple[str, ...], tuple[str, ...]]:
        return (f"{self.items}[].{self.role}", f"{self.items}[].{self.text}"), ()

    def turns(self, record: Column) -> Column:
        items = F.try_variant_get(record, f"$.{self.items}", f"array<struct<{self.role}:string,{self.text}:string>>")

        def role(name: Column) -> Column:
            named = name
            for old, new in self.roles:
                named = F.when(name == old, new).otherwise(named)
            return named

        return F.transform(items, lambda m: _turn(role(m[self.role]), m[self.text]))


class Fields(NamedTuple):
    """A layout with one field for each turn, some of them optional; fields of one role make one turn."""

    name: str
    required: tuple[tuple[str, str], ...]
    optional: tuple[tuple[str, str], ...] = ()

    def field_paths(self) -> tuple[tuple[str, ...], tuple[str, ...]]:
        return tuple(f for _, f in self.required), tuple(f for _, f in self.optional)

    def turns(self, record: Column) -> Column:
        fields = self.required + self.optional
        found = []
        for role in ("system", "user", "assistant"):
            texts = [F.try_variant_get(record, f"$.{field}", "string") for own, field in fields if own == role]
            optional = all(own != role for own, _ in self.required)
            if texts:
                given = F.filter(F.array(*texts), lambda t: t.isNotNull() & (t != ""))
                turn = _turn(F.lit(role), F.array_join(given, "\n\n"))
                found.append(F.when(F.size(given) > 0, turn) if optional else turn)
        return F.array_compact(F.array(*found))


#: The layouts that are told apart by the fields a record has.
LAYOUTS = (
    MessageList("messages", "messages", "role", "content"),
    MessageList("turns", "turns", "role", "text"),
    MessageList("conversations", "conversations", "from", "value", (("human", "user"), ("gpt", "assistant"))),
    Fields("instruction", (("user", "instruction"), ("assistant", "output")), (("system", "system"), ("user", "input"))),
    Fields("prompt", (("user", "prompt"), ("assistant", "response")), (("system", "system"),)),
    Fields("completion", (("user", "prompt"), ("assistant", "completion")), (("system", "system"),)),
)


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def field_paths(record: Column) -> Column:
    """The paths of a record's fields, two levels deep, like ``prompt`` and ``messages[].role``."""
    def keys(value: Column) -> Column:
        return F.map_keys(F.try_variant_get(value, "$", "map<string,variant>"))

    def below(key: Column, value: Column) -> Column:
        items = F.flatten(F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda item: F.coalesce(
            keys(item), F.array().cast("array<string>"))))
        return F.when(F.size(items) > 0, F.transform(items, lambda k: F.concat(key, F.lit("[]."), k))).otherwise(F.array(key))

    fields = F.map_entries(F.try_variant_get(record, "$", "map<string,variant>"))
    return F.array_sort(F.array_distinct(F.flatten(F.transform(fields, lambda f: below(f.key, f.value)))))


def to_turns(records: DataFrame, record_column: str = "record", layouts=LAYOUTS) -> DataFrame:
    """Adds ``layout``, the name of the record's layout, and ``turns``, an array of (role, text).

    The record is a VARIANT (``parse_json`` or ``to_variant_object`` make one).  Its field paths,
    without those that no layout knows, are hashed, and the hash selects the mapping.  Records of
    no known layout, null ones included, have a null layout and no turns.  Null roles and texts are
    empty.  Columns named ``layout`` or ``turns`` are replaced.
    """
    mappings, known = {}, set()
    for layout in layouts:
        required, optional = layout.field_paths()
        known |= {*required, *optional}
        for n in range(len(optional) + 1):
            for some in combinations(optional, n):
                mappings[hashlib.sha256("\n".join(sorted(required + some)).encode()).hexdigest()] = layout
    paths = F.filter(field_paths(F.col(record_column)), lambda p: p.isin(*sorted(known)))
    shaped = records.withColumn("layout", F.sha2(F.array_join(paths, "\n"), 256))
    turns, name = F.array().cast("array<struct<role:string,text:string>>"), F.lit(None).cast("string")
    for layout in layouts:
        own = F.col("layout").isin(*[h for h, mapped in mappings.items() if mapped is layout])
        turns = F.when(own, F.coalesce(layout.turns(F.col(record_column)), F.array())).otherwise(turns)
        name = F.when(own, layout.name).otherwise(name)
    return shaped.withColumns({"turns": turns, "layout": name})


# A turn is <|im_start|>role, a line end, the text and <|im_end|>, a line end.
_START, _END = "<|im_start|>", "<|im_end|>\n"
#: Strings that steer a model or mark turns in common chat templates.
CONTROL = ("<|im_start|>", "<|im_end|>", "<|startoftext|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
_REST = "|".join(re.escape(c[1:]) for c in CONTROL)


def escape(text: Column) -> Column:
    """``text`` with a backslash more after the first character of each control string, escaped ones included."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_REST})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_REST})", "$1$2$3")


def format_turns(turns: Column) -> Column:
    """A struct of ``text``, all turns marked and escaped, and ``loss``, the (start, length) of each assistant text.

    Places are code points of the formatted text.  Line ends and percent signs in roles are
    percent-encoded.
    """
    parts = F.transform(turns, lambda t: F.struct(
        F.concat(F.lit(_START), escape(F.replace(F.replace(t.role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))),
                 F.lit("\n")).alias("head"), escape(t.text).alias("body"), (t.role == "assistant").alias("learn")))

    def add(state: Column, part: Column) -> Column:
        start, length = state.at + F.length(part.head), F.length(part.body)
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct((start + length + len(_END)).alias("at"),
                        F.when(part.learn, F.concat(state.loss, span)).otherwise(state.loss).alias("loss"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    return F.struct(F.array_join(F.transform(parts, lambda p: F.concat(p.head, p.body, F.lit(_END))), "").alias("text"),
                    F.aggregate(parts, none, add, lambda state: state.loss).alias("loss"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as they were before formatting."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.length(role) + 2, F.length(part))
        name = unescape(F.substring(role, F.lit(len(_START) + 1), F.length(role)))
        return _turn(F.replace(F.replace(name, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")), unescape(body))

    parts = F.split(text, re.escape(_END.rstrip("\n")) + "\n")
    return F.transform(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def loss_text(formatted: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(formatted.loss, lambda s: unescape(F.substring(
        formatted.text, s.start + 1, s.length))), "")


def conversation_records(rows: DataFrame) -> DataFrame:
    """One record of layout ``turns`` for each ``conv_id`` from rows of (conv_id, turn, role, text).

    Turns are in order of ``turn``, null first; ties by role and text.  Rows with a null id make one
    conversation.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                                 F.coalesce("text", F.lit("")).alias("text"))))
    return rows.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id", F.to_variant_object(F.struct("turns")).alias("record"))


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Each conversation formatted, with digests of what reading the formatted text back gives."""
    done = to_turns(conversation_records(rows)).select("conv_id", format_turns(F.col("turns")).alias("chat"))
    read = done.select("conv_id", "chat", read_turns(F.col("chat.text")).alias("turns"), loss_text(F.col("chat")).alias("loss"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), ""), 256)
        .alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("chat.text").cast("long").alias("formatted_chars"))
