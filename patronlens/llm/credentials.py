"""Secret scanning that links the related parts of a credential.

A usable credential is a secret plus the account or endpoint it grants access to. High-confidence parts are
always reported. Others, such as a username, an address or a random-looking string, are harmless in isolation
and are reported only if a complementary part occurs anywhere in the same scope. A scope ends at a blank line
or a section header. Only built-in Spark functions are used.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronlens.llm.corpus import document_key, row_struct
from patronlens.operators.joins import join_stored_lookup
from patronlens.sources.scratch import materialize

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
SCOPE_END = "scope_end"


@dataclass(frozen=True)
class CredentialPattern:
    """Detection rule for leftmost, non-overlapping matches of ``pattern`` that also contain a match of ``check``.

    ``clue`` is a cheaper prefilter regex that must match every text in which ``pattern`` matches.
    """

    kind: str
    role: str
    pattern: str
    check: str = ""
    certain: bool = False
    clue: str = ""


def _assignment_prefilter(*names: str) -> str:
    """Build a prefilter regex for a name followed by ``_ASSIGNMENT_OPERATOR``.

    The names are tested only before a ``:`` or ``=``, not at every character. A lookbehind must have bounded
    length, so two spaces match regardless of what precedes them.
    """
    return rf"""[:=](?<=((?i:{"|".join(names)})["']?\x20?|\x20\x20)[:=])"""


_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_PASSCODE_NAMES = "pass|passphrase|pwd|pw|pin|auth"
_ACCOUNT_NAMES = "user(_?name)?|login|uid|(account|client|app|key)_?id"
_HOST_NAMES = "host(name)?|server|endpoint"
_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_ASSIGNMENT = rf"(?i)({_SECRET_NAMES}){_ASSIGNMENT_OPERATOR}"
_URL_USER_LOOKBEHIND = r"(?<=:)(?<=://[^\s:/@]{1,64}:)"
_TOKEN_CHARACTERS = r"A-Za-z0-9+/_\-"
# Java matches a named character class with one table lookup, but tests explicit ranges one by one.
_HEX_PREFILTER = r"\p{XDigit}{24}"

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"{_SECRET_ASSIGNMENT}[A-Za-z0-9+/_.=-]+",
        check=rf"^{_SECRET_ASSIGNMENT}[^\x20\x22']{{6}}",
        certain=True,
        clue=_assignment_prefilter(_SECRET_NAMES),
    ),
    CredentialPattern("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", certain=True),
    CredentialPattern("hex", SECRET, r"[0-9a-f]{24,}", certain=True),
    CredentialPattern(
        "opaque",
        SECRET,
        rf"(?<![{_TOKEN_CHARACTERS}.])[{_TOKEN_CHARACTERS}]{{20,}}=*",
        check=r"^(?=.*[a-z])(?=.*[0-9])(?=.+[A-Z])",
    ),
    CredentialPattern(
        "passcode",
        SECRET,
        rf"""(?i)(?<![a-z])({_PASSCODE_NAMES}){_ASSIGNMENT_OPERATOR}[^\s"',;]{{4,}}""",
        clue=_assignment_prefilter(_PASSCODE_NAMES),
    ),
    CredentialPattern(
        "url_password", SECRET, rf"{_URL_USER_LOOKBEHIND}[^\s/@]+(?=@)", clue="://"
    ),
    CredentialPattern(
        "url_user", IDENTIFIER, r"(?<=://)[^\s:/@]{1,64}(?=:[^\s/@]+@)", clue="://"
    ),
    CredentialPattern(
        "account",
        IDENTIFIER,
        rf"(?i)(?<![a-z])({_ACCOUNT_NAMES}){_ASSIGNMENT_OPERATOR}[\w.@-]+",
        clue=_assignment_prefilter(_ACCOUNT_NAMES),
    ),
    CredentialPattern(
        "url",
        ENDPOINT,
        r"""(?<![a-z0-9+])[a-z][a-z0-9+]{1,15}+://[^\s"'<>]+""",
        clue="://",
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])({_HOST_NAMES}){_ASSIGNMENT_OPERATOR}[\w.-]++(?!://)(:[0-9]+)?",
        clue=_assignment_prefilter(_HOST_NAMES),
    ),
    CredentialPattern(
        "scope_end", SCOPE_END, r"\n[\x20\t\r]*(\n|\[[^\]\n]{1,80}\]|---)"
    ),
)
HIGH_CONFIDENCE_KINDS = tuple(rule.kind for rule in CREDENTIAL_PATTERNS if rule.certain)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add or replace a ``secrets`` column of detected spans, sorted by start and then by ``CREDENTIAL_PATTERNS`` order.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive), ``certain``, and ``linked_to``: the kinds
    of the non-overlapping complementary parts in its scope. Null or empty text has no spans, and duplicate rows get
    identical spans. Only matches are shuffled, and the cost of linking is linear in their number.
    """
    parts = materialize(_find_candidate_parts(docs))
    linked = _link_complementary_parts(parts)
    span = F.struct("start", "order", "kind", "end", "certain", "linked_to")
    sorted_spans = F.transform(
        F.array_sort(F.collect_list(span)),
        lambda match: F.struct(
            match.kind, match.start, match.end, match.certain, match.linked_to
        ),
    )
    findings = (
        linked.filter("certain or size(linked_to) > 0")
        .groupBy("doc")
        .agg(sorted_spans.alias("secrets"))
    )
    joined = join_stored_lookup(
        docs.select(document_key(), row_struct()),
        materialize(findings),
        ["doc"],
        "left",
    )
    row_with_secrets = F.col("row").withField(
        "secrets", F.coalesce("secrets", F.array())
    )
    return joined.select(row_with_secrets.alias("row")).select("row.*")


def _find_candidate_parts(docs: DataFrame) -> DataFrame:
    """Return all candidate parts with their offsets and ``scope``, skipping texts that cannot contain a finding.

    Spark's regex extraction does not return match offsets, so they are derived from the match and gap lengths.
    """
    text = F.col("text")
    is_candidate = reduce(
        or_,
        (
            _contains_pattern(text, rule)
            for rule in CREDENTIAL_PATTERNS
            if rule.certain or rule.role == SECRET
        ),
    )
    candidate_docs = docs.filter(_may_contain_secret(text) & is_candidate).select(
        document_key(), text
    )
    matches = F.concat(
        *(
            _extract_matches(text, rule_index, rule)
            for rule_index, rule in enumerate(CREDENTIAL_PATTERNS)
        )
    )
    match_rows = (
        candidate_docs.select("doc", F.inline(matches)).distinct().repartition("doc")
    )

    end = (
        F.sum(F.col("gap") + F.col("size"))
        .over(Window.partitionBy("doc", "order").orderBy("number"))
        .cast("int")
    )
    spans = (
        match_rows.withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("size"))
        .filter("valid")
    )
    scope = F.count_if(F.col("role") == SCOPE_END).over(
        Window.partitionBy("doc").orderBy("start")
    )
    scoped_spans = spans.select(
        "doc", "order", "kind", "role", "certain", "start", "end", scope.alias("scope")
    )
    return scoped_spans.filter(F.col("role") != SCOPE_END)


def _may_contain_secret(text: Column) -> Column:
    """Cheaply prefilter texts so that most skip the full patterns. Allows false positives, but no false negatives.

    Every finding requires a high-confidence part, an identifier or an endpoint, so this check must cover each such
    entry in ``CREDENTIAL_PATTERNS``.
    """
    has_separator = text.contains(":") | text.contains("=")
    has_url_or_name = text.contains("://") | text.rlike(
        _assignment_prefilter(_SECRET_NAMES, _ACCOUNT_NAMES, _HOST_NAMES)
    )
    return (
        text.contains("AKIA")
        | (has_separator & has_url_or_name)
        | text.rlike(_HEX_PREFILTER)
    )


def _contains_pattern(text: Column, rule: CredentialPattern) -> Column:
    has_match = text.rlike(rule.pattern)
    return text.rlike(rule.clue) & has_match if rule.clue else has_match


def _extract_matches(text: Column, rule_index: int, rule: CredentialPattern) -> Column:
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
    gaps = F.split(text, rule.pattern)
    match_gap_pairs = F.arrays_zip(matches.alias("hit"), gaps.alias("gap"))

    def build_match_struct(pair: Column, match_index: Column) -> Column:
        return F.struct(
            F.lit(rule_index).alias("order"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.role).alias("role"),
            F.lit(rule.certain).alias("certain"),
            match_index.alias("number"),
            F.length(pair.gap).alias("gap"),
            F.length(pair.hit).alias("size"),
            pair.hit.rlike(rule.check).alias("valid"),
        )

    match_structs = F.transform(
        F.filter(match_gap_pairs, lambda pair: pair.hit.isNotNull()), build_match_struct
    )
    return F.when(_contains_pattern(text, rule), match_structs).otherwise(F.array())


def _link_complementary_parts(parts: DataFrame) -> DataFrame:
    """Add ``linked_to``, the kinds of non-overlapping complementary parts in the same scope, using an interval join.

    A kind has a match entirely before or after a part if and only if its minimum end or maximum start lies there.
    """
    kind_bounds = parts.groupBy("doc", "scope", "kind", "role")
    kind_bounds = kind_bounds.agg(
        F.min("end").alias("first_end"), F.max("start").alias("last_start")
    )
    bounds_struct = F.struct("kind", "role", "first_end", "last_start")
    scopes = kind_bounds.groupBy("doc", "scope").agg(
        F.collect_list(bounds_struct).alias("kinds")
    )

    def is_linked(other: Column) -> Column:
        is_complementary = (F.col("role") == SECRET) != (other.role == SECRET)
        return is_complementary & (
            (other.first_end <= F.col("start")) | (other.last_start >= F.col("end"))
        )

    linked_kinds = F.array_sort(F.filter("kinds", is_linked).kind)
    return parts.join(scopes, ["doc", "scope"]).withColumn("linked_to", linked_kinds)
