"""Chat formatting: conversations whose messages hold typed parts (text, image,
audio, document) become one training text each.

Everything here is built-in Spark functions.  A visitor turns every part into
a segment of text, and a running sum of segment lengths gives the place of
each segment, so that neither the loss mask nor the attachments are searched
for in the finished text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What a part may say of itself; fields that its type has no use for are null.
PART = "type string, text string, source string, width int, height int, seconds double, pages int"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks of a turn, and the control strings that a text must not hold."""

    turn: str = "<|start_header_id|>"
    says: str = "<|end_header_id|>"
    end: str = "<|eot_id|>"
    learned_role: str = "assistant"
    reserved: tuple[str, ...] = (
        "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>",
        "<|begin_of_text|>", "<|end_of_text|>",
    )

    def placeholder(self, kind: str) -> str:
        return f"<|{kind}|>"

    def controls(self) -> list[str]:
        """Every string that means something besides its own letters."""
        marks = [self.turn, self.says, self.end, *map(self.placeholder, [*ATTACHMENTS, "attachment"]), *self.reserved]
        if any(len(m) < 2 or "\\" in m for m in marks):
            raise ValueError("control strings need two characters or more and no backslash")
        return list(dict.fromkeys(marks))


@dataclass(frozen=True)
class TokenRules:
    """How many tokens a model makes of an attachment in place of its mark."""

    image_patch: int = 28
    audio_per_second: float = 25.0
    document_per_page: int = 256


def _image(part: Column, rules: TokenRules) -> Column:
    return F.ceil(part["width"] / rules.image_patch) * F.ceil(part["height"] / rules.image_patch)


def _audio(part: Column, rules: TokenRules) -> Column:
    return F.ceil(part["seconds"] * rules.audio_per_second)


def _document(part: Column, rules: TokenRules) -> Column:
    return part["pages"] * rules.document_per_page


#: The token count of each attachment type.
ATTACHMENTS: dict[str, Callable[[Column, TokenRules], Column]] = {"image": _image, "audio": _audio, "document": _document}


def text_parts(text: Column) -> Column:
    """The parts of a message that is a text only."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"))).cast("array<struct<type:string,text:string>>")


def escape(text: Column, template: ChatTemplate) -> Column:
    """Break up control strings: a backslash follows the first letter of each,
    and every backslash of the text itself is doubled."""
    starts = "|".join(re.escape(m) for m in template.controls())
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"(?s)(?=(?:{starts}))(.)", r"$1\\")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _visit(
    part: Column, before: Column, role: Column, known: set[str], template: ChatTemplate, rules: TokenRules
) -> Column:
    """A part as a segment: its text, whether a model learns it, and, for an
    attachment, its type, source and token count.  A text right after a text
    starts with a backslash, so that the two can't spell a control string."""
    field = lambda name, kind: (part[name] if name in known else F.lit(None)).cast(kind)
    whole = {n: field(n, k) for n, k in (x.strip().split(" ") for x in PART.split(","))}
    is_text = F.coalesce(whole["type"], F.lit("text")) == "text"
    text = escape(F.coalesce(whole["text"], F.lit("")), template)
    text = F.when(before & text.rlike(r"^[^\\]"), F.concat(F.lit("\\"), text)).otherwise(text)
    mark, tokens = F.lit(template.placeholder("attachment")), F.lit(0)
    for kind, count in ATTACHMENTS.items():
        mark = F.when(whole["type"] == kind, template.placeholder(kind)).otherwise(mark)
        tokens = F.when(whole["type"] == kind, F.coalesce(count(whole, rules), F.lit(0))).otherwise(tokens)
    return _segment(
        F.when(is_text, text).otherwise(mark),
        learned=is_text & (role == template.learned_role),
        kind=F.when(~is_text, whole["type"]),
        source=F.when(~is_text, whole["source"]),
        tokens=F.when(~is_text, tokens),
    )


def _segment(text: Column, learned=False, kind=None, source=None, tokens=None) -> Column:
    value = lambda x: x if isinstance(x, Column) else F.lit(x)
    return F.struct(
        text.alias("text"),
        value(learned).alias("learned"),
        value(kind).cast("string").alias("type"),
        value(source).cast("string").alias("source"),
        value(tokens).cast("long").alias("tokens"),
    )


def format_chats(
    messages: DataFrame, template: ChatTemplate = ChatTemplate(), rules: TokenRules = TokenRules()
) -> DataFrame:
    """One training text per conversation.

    ``messages`` has conv_id, turn, role and parts, an array of structs with
    some or all fields of ``PART``; other columns are ignored.  Returns

    - conv_id
    - formatted: the whole text
    - loss_spans: start and length of every text that the learned role says, in
      order; both count UTF-8 bytes, as a span of bytes is cut out without
      reading what stands before it
    - attachments: start (in bytes), type, source and tokens of every attachment,
      in order
    - attachment_tokens: tokens that the attachments add to the text

    Messages stand in the order of their turn, a null one first; messages of one
    turn in that of role and parts, and equal ones are all kept.  A null role or
    text counts as empty, a part without a type as text, and null parts as none.
    An attachment of another type gets a general mark and no tokens, one without
    its measures no tokens.  A conversation's text is one value of a row, so it
    can't be longer than 2 GB.  No messages give no rows.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "parts")
    known = set(messages.schema["parts"].dataType.elementType.names)
    role = F.coalesce("role", F.lit(""))
    head = _segment(F.concat(F.lit(template.turn), escape(role, template), F.lit(template.says)))
    kind = lambda i: F.coalesce(F.get("parts", i)["type"] if "type" in known else F.lit(None), F.lit("text"))
    said = F.transform("parts", lambda part, i: _visit(part, (i > 0) & (kind(i - 1) == "text"), role, known, template, rules))
    segments = (
        messages.select("conv_id", "turn", "role", "parts")
        .withColumn("message", F.row_number().over(order))
        .select("conv_id", "message", F.posexplode(F.concat(F.array(head), F.coalesce(said, F.array()), F.array(_segment(F.lit(template.end))))))
        .select("conv_id", "message", "pos", "col.*")
    )
    before = Window.partitionBy("conv_id").orderBy("message", "pos").rowsBetween(Window.unboundedPreceding, -1)
    size = F.octet_length("text").cast("long")
    placed = segments.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0).cast("long")))
    text = F.sort_array(F.collect_list(F.struct("message", "pos", "text")))
    spans = F.collect_list(F.when(F.col("learned"), F.struct("start", size.alias("length"))))
    attached = F.collect_list(F.when(F.col("type").isNotNull(), F.struct("start", "type", "source", "tokens")))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.transform(text, lambda s: s["text"]), "").alias("formatted"),
        F.sort_array(spans).alias("loss_spans"),
        F.sort_array(attached).alias("attachments"),
        F.coalesce(F.sum("tokens"), F.lit(0).cast("long")).alias("attachment_tokens"),
    )


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted text, as structs of role and text; a mark of an
    attachment stays in the text."""
    ends = F.split(formatted, re.escape(template.end), -1)

    def turn(piece: Column) -> Column:
        halves = F.split(piece, re.escape(template.says), 2)
        role = F.substring(halves[0], len(template.turn) + 1, 1 << 30)
        return F.struct(unescape(role).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(F.slice(ends, F.lit(1), F.size(ends) - 1), turn)


def read_spans(formatted: Column, spans: Column) -> Column:
    """The unescaped texts at ``spans`` of a formatted text."""
    # the outer transform holds the bytes once for all spans
    cut = lambda data: F.transform(spans, lambda s: unescape(F.substring(data, s["start"].cast("int") + 1, s["length"].cast("int")).cast("string")))
    return F.element_at(F.transform(F.array(formatted.cast("binary")), cut), 1)
