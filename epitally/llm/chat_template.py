"""Chat template column expressions for formatting turns, parsing them, and extracting the text in a loss mask."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from epitally.functions.columns import bind

ESCAPE = "\N{SYMBOL FOR ESCAPE}"
BLOCK_CHARS = 1024


def _escape_pairs(strings: Sequence[str]) -> list[tuple[Column, Column]]:
    return [
        (F.lit(string), F.lit(f"{ESCAPE}{index};"))
        for index, string in enumerate([ESCAPE, *strings])
    ]


def _escape(text: Column, strings: Sequence[str]) -> Column:
    return reduce(lambda acc, pair: F.replace(acc, *pair), _escape_pairs(strings), text)


def _unescape(text: Column, strings: Sequence[str]) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *reversed(pair)),
        reversed(_escape_pairs(strings)),
        text,
    )


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as ``opening``, the role, a newline, the text, ``closing`` and a newline.

    Within roles and texts, both markers and the ``reserved`` strings are escaped as the escape symbol, an index and a
    semicolon. This prevents a message from injecting another turn, and is always reversible.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    # Control strings used by other common templates and tokenizers.
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        for control_string in self._in_texts:
            if ESCAPE in control_string or not re.match("[^0-9;]", control_string):
                raise ValueError(
                    f"The control string {control_string!r} could be confused with an escape code."
                )
        for marker in (self.opening, self.closing):
            if (
                "\n" in marker
                or self.opening[0] in marker[1:]
                or self.closing.startswith(self.opening)
            ):
                raise ValueError(
                    "A marker must be one line, inside which no opening marker can begin."
                )

    @property
    def _in_texts(self) -> tuple[str, ...]:
        return (self.opening, self.closing, *self.reserved)

    @property
    def _in_roles(self) -> tuple[str, ...]:
        return (*self._in_texts, "\n")

    @property
    def tail(self) -> str:
        """The turn suffix: the closing marker and a newline."""
        return self.closing + "\n"

    def head(self, role: Column) -> Column:
        """Build the turn prefix: the opening marker, the escaped role and a newline."""
        return F.concat(F.lit(self.opening), _escape(role, self._in_roles), F.lit("\n"))

    def body(self, text: Column) -> Column:
        """Return the escaped text of a turn."""
        return _escape(text, self._in_texts)

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            role = F.substring_index(turn, "\n", 1)
            text = F.substring(
                turn,
                F.length(role) + 2,
                F.length(turn) - F.length(role) - 1 - len(self.tail),
            )
            role = _unescape(role, self._in_roles)
            text = _unescape(text, self._in_texts)
            return F.struct(role.alias("role"), text.alias("text"))

        opening_pattern = "".join(
            f"\\x{{{ord(character):x}}}" for character in self.opening
        )
        return F.transform(
            F.filter(F.split(formatted, opening_pattern), lambda _, index: index > 0),
            parse_turn,
        )

    def masked_texts(self, formatted: Column, spans: Column) -> Column:
        """Extract the original text for each span of a loss mask.

        Indexing into a string requires a scan from its start, so spans are looked up in short blocks.
        """

        def extract_span(blocks: Column, span: Column) -> Column:
            start_block = (span["start"] / BLOCK_CHARS).cast("int")
            length = span["end"] - span["start"]
            block_text = F.array_join(
                F.slice(
                    blocks, start_block + 1, (length / BLOCK_CHARS).cast("int") + 2
                ),
                "",
            )
            return _unescape(
                F.substring(block_text, span["start"] % BLOCK_CHARS + 1, length),
                self._in_texts,
            )

        all_blocks = F.regexp_extract_all(
            formatted, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}+"), 0
        )
        return bind(
            all_blocks,
            lambda blocks: F.transform(spans, lambda span: extract_span(blocks, span)),
        )
