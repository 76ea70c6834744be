"""Formats conversations as training text with a loss mask, and reads them back.

A turn consists of typed parts.  Text goes into the output as it is, except that control
strings inside it are escaped; images, audio and documents leave a numbered placeholder
there, and their references and the tokens they expand to are recorded beside it.
Everything is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
PART = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"


def escape(text: Column) -> Column:
    """Text that holds no control string: every backslash doubled, then one put inside each ``<|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


class PartVisitor:
    """What each kind of part turns into: its text in the output, and the tokens it expands to.

    Subclass it to change placeholders or sizes.  A part of another kind counts as text.
    """

    image_patch = 28
    audio_tokens_per_second = 25
    tokens_per_page = 1024
    kinds = ("image", "audio", "document")

    def placeholder(self, part: Column, number: Column) -> Column:
        return F.concat(F.lit("<|"), part.kind, F.lit(":"), (number + 1).cast("string"), F.lit("|>"))

    def image(self, part: Column) -> Column:
        patches = lambda size: F.ceil(F.coalesce(size, F.lit(self.image_patch)) / self.image_patch)
        return patches(part.width) * patches(part.height)

    def audio(self, part: Column) -> Column:
        return F.ceil(F.coalesce(part.seconds, F.lit(0.0)) * self.audio_tokens_per_second)

    def document(self, part: Column) -> Column:
        return F.coalesce(part.pages, F.lit(1)) * self.tokens_per_page

    def tokens(self, part: Column) -> Column:
        found = F.lit(0).cast("bigint")
        for kind in self.kinds:
            found = F.when(part.kind == kind, getattr(self, kind)(part).cast("bigint")).otherwise(found)
        return found

    def is_attachment(self, part: Column) -> Column:
        return F.coalesce(part.kind.isin(*self.kinds), F.lit(False))

    def visit(self, part: Column, number: Column) -> Column:
        text = escape(F.coalesce(part.text, F.lit("")))
        return F.struct(
            F.when(self.is_attachment(part), self.placeholder(part, number)).otherwise(text).alias("written"),
            self.is_attachment(part).alias("attached"),
            F.struct((number + 1).alias("part"), part.kind.alias("kind"), part.uri.alias("uri"), self.tokens(part).alias("tokens")).alias("reference"),
        )


def written_parts(visited: Column) -> Column:
    """Parts of a turn joined; a ``|`` that meets a ``<`` of the part before is escaped like any ``<|``."""
    def joined(before: Column, part: Column) -> Column:
        meets = before.endswith("<") & part.written.startswith("|")
        return F.concat(before, F.when(meets, F.lit("\\")).otherwise(F.lit("")), part.written)

    one = F.get(visited.written, F.lit(0))
    return F.when(F.size(visited) == 1, one).otherwise(F.aggregate(visited, F.lit(""), joined))


def text_part(text: Column) -> Column:
    """A turn's parts when it is plain text."""
    empty = {"uri": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    fields = [F.lit(None).cast(kind).alias(name) for name, kind in empty.items()]
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *fields))


def format_conversations(turns: DataFrame, visitor: PartVisitor = PartVisitor()) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, parts).

    Returns conv_id, n_turns, formatted, loss_spans, attachments and attached_tokens.
    ``loss_spans`` are the places (start from 0, length) of assistant texts in the UTF-8
    bytes of ``formatted``.  Turns with equal numbers follow by role, then text.  A null
    role, text or part list is empty, and turns with a null conv_id form one
    conversation.  Other columns are ignored.  A conversation becomes one string, so its
    length is bounded by what a row can hold.
    """
    visited = F.transform(F.coalesce("parts", F.array().cast(f"array<{PART}>")), visitor.visit)
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("<\\n"))
    rows = turns.select("conv_id", "turn", role.alias("role"), visited.alias("p")).select(
        "conv_id", "turn", "role", written_parts(F.col("p")).alias("text"),
        F.filter("p", lambda x: x.attached).alias("attached"),
    )
    head = F.concat(F.lit(START), "role", F.lit("\n"))
    size = F.octet_length(head) + F.octet_length("text") + len(f"{END}\n")
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.sum(size).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    placed = rows.select(
        "conv_id",
        F.row_number().over(in_order).alias("n"),
        F.concat(head, "text", F.lit(f"{END}\n")).alias("piece"),
        (F.coalesce(before, F.lit(0)) + F.octet_length(head)).alias("start"),
        F.octet_length("text").alias("length"),
        (F.col("role") == LEARNED_ROLE).alias("learned"),
        "attached.reference",
    )
    listed = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("n", "piece", "start", "length", "learned", "reference"))).alias("t")
    )
    references = F.flatten(F.transform("t", lambda t: F.transform(t.reference, lambda r: F.struct(
        t.n.alias("turn"), r.part.alias("part"), r.kind.alias("kind"), r.uri.alias("uri"), r.tokens.alias("tokens")
    ))))
    return listed.select(
        "conv_id",
        F.size("t").cast("bigint").alias("n_turns"),
        F.array_join("t.piece", "").alias("formatted"),
        F.transform(F.filter("t", lambda t: t.learned), lambda t: F.struct(t.start.alias("start"), t.length.alias("length"))).alias("loss_spans"),
        references.alias("attachments"),
    ).withColumn("attached_tokens", F.aggregate("attachments.tokens", F.lit(0).cast("bigint"), lambda a, b: a + b))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation; placeholders stay in the text."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")
    body = F.transform(pieces, lambda p: F.substr(p, F.lit(len(START) + 1)))
    return F.transform(body, lambda b: F.struct(
        unescape(F.replace(F.substring_index(b, "\n", 1), F.lit("<\\n"), F.lit("\n"))).alias("role"),
        unescape(F.substr(b, F.length(F.substring_index(b, "\n", 1)) + 2)).alias("text"),
    ))


def learned_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, in order."""
    data = formatted.cast("binary")
    return F.transform(loss_spans, lambda s: unescape(F.substring(data, s.start.cast("int") + 1, s.length).cast("string")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats ``turns`` (conv_id, turn, role, text) and sums up what is read back from the output.

    Returns conv_id, n_turns, turns_sha256 (role and text of every turn, each with a line
    break), loss_chars and loss_sha256 (all text under the loss mask) and formatted_chars.
    """
    output = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read = output.select(
        "conv_id",
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(learned_texts(F.col("formatted"), F.col("loss_spans")), "").alias("learned"),
    )
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
