"""Chat templates as column expressions that delimit turns, escape special tokens and parse transcripts."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketframe.llm.frames import let


@dataclass(frozen=True)
class ChatTemplate:
    r"""The special tokens (control strings) of a chat format.

    Attributes:
        begin: The token that starts a transcript.
        marks: The message prefix and suffix for each role.
        other: For any other role, the tokens before the role name, before the text and after the text.

    A special token in message text is escaped with a backslash after its first character, so `</s>` becomes
    `<\/s>`. A token that already has backslashes there gets one more, which makes escaping reversible.
    All other text is unchanged, so backslashes in code and formulas are preserved.
    """

    begin: str
    marks: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]

    def __post_init__(self) -> None:
        if not self.marks or any(
            len(token) < 2 or "\\" in token for token in self.controls
        ):
            raise ValueError(
                "a template needs a role, and control strings of 2 characters or more without backslashes"
            )
        non_opening_tokens = {
            self.begin,
            *self.other[1:],
            *(suffix for _, suffix in self.marks.values()),
        }
        if len(set(self.openings) - non_opening_tokens) < len(self.openings):
            raise ValueError("a string that opens a turn must have no other use")
        for left, right in product(self.controls, repeat=2):
            overlaps = any(right.startswith(left[i:]) for i in range(1, len(left)))
            if overlaps or left != right and right in left:
                raise ValueError(
                    f"{left!r} and {right!r} overlap, so a text could complete one of them"
                )

    @property
    def controls(self) -> list[str]:
        return sorted(
            {
                self.begin,
                *self.other,
                *(token for pair in self.marks.values() for token in pair),
            }
        )

    @property
    def openings(self) -> list[str]:
        return [self.other[0], *(prefix for prefix, _ in self.marks.values())]

    def escape(self, text: Column) -> Column:
        """Escape all special tokens in `text`."""
        # A character search is much faster than a regex, and most texts contain no token's first character.
        may_contain_token = reduce(
            or_, map(text.contains, sorted({token[0] for token in self.controls}))
        )
        return F.when(
            may_contain_token,
            F.regexp_replace(text, self._control_starts(r"\\*+"), r"$0\\"),
        ).otherwise(text)

    def unescape(self, text: Column) -> Column:
        """Reverse `escape` to recover the original text."""
        pattern = "(" + self._control_starts(r"\\++") + r")\\"
        return let(
            text,
            lambda raw: F.when(
                raw.contains("\\"), F.regexp_replace(raw, pattern, "$1")
            ).otherwise(raw),
        )

    def before(self, role: Column) -> Column:
        """Return the message prefix for `role`."""
        fallback = F.concat(
            F.lit(self.other[0]), self.escape(role), F.lit(self.other[1])
        )
        return F.coalesce(
            *(F.when(role == name, pair[0]) for name, pair in self.marks.items()),
            fallback,
        )

    def after(self, role: Column) -> Column:
        """Return the message suffix for `role`."""
        return F.coalesce(
            *(F.when(role == name, pair[1]) for name, pair in self.marks.items()),
            F.lit(self.other[2]),
        )

    def parse(self, transcript: Column) -> Column:
        """Parse a transcript into the original `role` and `text` of each turn."""

        def extract_between(turn: Column, prefix: str, suffix: str) -> Column:
            return self.unescape(
                F.substring_index(F.substring_index(turn, prefix, -1), suffix, 1)
            )

        def parse_turn(turn: Column) -> Column:
            def build_message(role: Column, prefix: str, suffix: str) -> Column:
                return F.struct(
                    role.alias("role"),
                    extract_between(turn, prefix, suffix).alias("text"),
                )

            role_cases = (
                F.when(turn.startswith(pair[0]), build_message(F.lit(name), *pair))
                for name, pair in self.marks.items()
            )
            return F.coalesce(
                *role_cases,
                build_message(extract_between(turn, *self.other[:2]), *self.other[1:]),
            )

        first_chars = re.escape("".join(token[0] for token in self.openings))
        segments = F.split(
            transcript,
            f"(?=[{first_chars}])(?={'|'.join(map(re.escape, self.openings))})",
        )
        return F.transform(F.filter(segments, lambda _, i: i > 0), parse_turn)

    def _control_starts(self, backslash_pattern: str) -> str:
        """Build a regex matching the first character of any special token with `backslash_pattern` after that character."""
        return "|".join(
            f"{re.escape(token[0])}(?={backslash_pattern}{re.escape(token[1:])})"
            for token in self.controls
        )


BRACKET_TEMPLATE = ChatTemplate(
    begin="<s>",
    marks={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANSWER]", "</s>"),
    },
    other=("[ROLE]", "[TEXT]", "[/TEXT]"),
)
TAG_TEMPLATE = ChatTemplate(
    begin="<|begin|>",
    marks={
        role: (f"<|{role}|>", "<|end|>") for role in ("system", "user", "assistant")
    },
    other=("<|role|>", "<|text|>", "<|end|>"),
)
