"""Allow or block pages using rules on their URL host and path."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.arrays import unpack_bytes
from marketframe.llm.frames import unique_column_name
from marketframe.llm.wildcards import WildcardAutomaton

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`.

    Both fields accept `WildcardAutomaton` wildcards, e.g. `UrlRule(BLOCK, "casino-*.com", "/*/ads/")`.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")
        if not self.host or "/" in self.host or self.path[:1] not in ("", "/"):
            raise ValueError(
                "a rule needs a host, and its path must be empty or start with /"
            )

    @property
    def name(self) -> str:
        """The ASCII-lowercased host concatenated with the path."""
        return self.host.encode().lower().decode() + self.path

    def patterns(self) -> list[str]:
        """Return the glob patterns over host and path. The rule applies if any of them matches."""
        suffixes = ["**"] if self.path else ["", "/**"]
        return [
            prefix + self.name + suffix for prefix in ("", "*.") for suffix in suffixes
        ]


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the matching `rule`, and its `verdict`.

    The host extends from the first `://` to the next `/`, `?`, `#` or the end, with ASCII letters
    lowercased. The path follows it up to `?` or `#`. The longest matching rule takes precedence; ties
    go to block rules, then to the rule listed first. If none matches, `rule` is null and `default` applies.

    All rules are evaluated in a single pass over each URL, without a shuffle. They are serialized with
    the job at 128 bytes per character, which suits lists of up to roughly ten thousand rules.

    A URL that is null or lacks `://` gets an empty host and path. Rows are evaluated independently,
    with no limit on URL length. Existing columns with the four output names are overwritten, and all
    others pass through. Empty input produces empty output.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    automaton = WildcardAutomaton(
        [pattern for rule in sorted_rules for pattern in rule.patterns()]
    )
    outcomes = pa.array(
        [
            (None, default),
            *(
                (rule.name, rule.verdict)
                for rule in sorted_rules
                for _ in rule.patterns()
            ),
        ],
        pa.struct({"rule": pa.string(), "verdict": pa.string()}),
    )

    @F.arrow_udf("rule string, verdict string")
    def match_rules(urls: pa.Array) -> pa.Array:
        return outcomes.take(automaton.first_matches(*unpack_bytes(urls)) + 1)

    def extract_url_part(group_index: int) -> Column:
        return F.regexp_extract(
            F.coalesce("url", F.lit("")), _HOST_AND_PATH, group_index
        )

    host = F.translate(
        extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )
    outcome_col = unique_column_name(pages, "_outcome")
    return (
        pages.withColumns({"host": host, "path": extract_url_part(2)})
        .withColumn(outcome_col, match_rules(F.concat("host", "path")))
        .withColumns({name: F.col(outcome_col)[name] for name in ("rule", "verdict")})
        .drop(outcome_col)
    )
