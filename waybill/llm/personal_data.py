"""Find personal data and credentials in texts.

E-mail addresses, IP addresses, card numbers and phone numbers follow fixed patterns. Credentials do
not, so several weak labelers vote on every token that might be one: its form, a list of
known key prefixes, the words before it, and how varied it is. No labeled data is needed.
Expectation-maximisation finds how reliable each labeler is from how they agree. Its verdicts
then train a classifier on finer features, which decides. Both are fitted to counts of vote
patterns, of which there are few however many texts there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.tables import passing_others, settle

# In all patterns, \G or the look-behind lets a match begin only where a run of its characters does:
# from within the run it would fail just the same. This keeps long runs cheap.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Twelve or more key characters, with a digit and a letter among them.
TOKEN = (
    r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{12,}+"
)
KINDS = ("email", "ip", "card", "phone", "secret")
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
#: How well-known services begin their keys.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "github_pat_", "glpat-", "xoxb-", "xoxp-", "sk_live_", "sk-", "eyJ")
#: Words that come just before a credential.
CONTEXT = r"(?i)(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|credential)s?[\x22'\x20]*[:=][\x22'\x20]*$"
#: Characters before a token that its context is read from.
CONTEXT_LENGTH = 40
#: Matches of a text that are placed together.
BLOCK_MATCHES = 200


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    doubled = F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])
    values = F.transform(
        F.sequence(F.lit(1), F.length(digits)),
        lambda i: F.substring(digits, -i, F.lit(1)).cast("int"),
    )
    weighed = F.transform(values, lambda x, i: F.when(i % 2 == 1, F.get(doubled, x)).otherwise(x))
    return F.aggregate(weighed, F.lit(0), lambda total, x: total + x) % 10 == 0


def _is_card(match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)


def _always(match: Column) -> Column:
    return match.isNotNull()


def _is_phone(match: Column) -> Column:
    return F.length(F.regexp_replace(match, "[^0-9]", "")).between(9, 15)


def _is_ip(match: Column) -> Column:
    return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed only once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _spans(text: Column, pattern: str, holds: Callable[[Column], Column]) -> Column:
    """The matches of a pattern that hold: start, end (in code points), the match, the text before it.

    Spark copies an array for each element added to it. So matches are placed in blocks, and then the blocks,
    which keeps the work in line with the number of matches.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    found = F.arrays_zip(matches.alias("match"), between.alias("before"))
    none = F.array().cast("array<struct<start:int,end:int,match:string,before:string>>")
    nowhere = F.lit(0).alias("at")

    def place(a: Column, x: Column) -> Column:
        start = a["at"] + F.length(x["before"])
        end = start + F.length(x["match"])
        span = F.struct(
            start.alias("start"), end.alias("end"), x["match"].alias("match"), F.right(x["before"], F.lit(CONTEXT_LENGTH)).alias("before")
        )
        return F.struct(end.alias("at"), F.when(holds(x["match"]), F.array_append(a["spans"], span)).otherwise(a["spans"]).alias("spans"))

    def shift(a: Column, block: Column) -> Column:
        moved = F.transform(
            block["spans"],
            lambda s: F.struct(
                (s["start"] + a["at"]).alias("start"), (s["end"] + a["at"]).alias("end"), s["match"].alias("match"), s["before"].alias("before")
            ),
        )
        return F.struct((a["at"] + block["at"]).alias("at"), F.array_append(a["blocks"], moved).alias("blocks"))

    def placed(pairs: Column) -> Column:
        # The last pair has the text after the last match, and none itself.
        starts = F.sequence(F.lit(1), F.size(pairs) - 1, F.lit(BLOCK_MATCHES))
        blocks = F.transform(
            starts,
            lambda i: F.aggregate(
                F.slice(pairs, i, F.least(F.lit(BLOCK_MATCHES), F.size(pairs) - i)), F.struct(nowhere, none.alias("spans")), place
            ),
        )
        start = F.struct(nowhere, F.array().cast("array<array<struct<start:int,end:int,match:string,before:string>>>").alias("blocks"))
        return F.aggregate(blocks, start, shift, lambda a: F.flatten(a["blocks"]))

    return F.when(text.rlike(pattern), _with(found, placed)).otherwise(none)


def _votes(span: Column) -> list[Column]:
    """The labelers' votes on a token: 1 for a credential, -1 against, 0 for none."""
    token = span["match"]
    changes = F.length(F.regexp_replace(token, "[A-Za-z_/+-]++|[0-9]++", "x"))
    form = F.when(token.rlike("^(?:[0-9a-f]{16,}|[A-Z0-9]{16,}|[A-Za-z0-9_-]{24,})$"), 1).when(F.length(token) < 16, -1)
    known = F.when(F.greatest(*[F.startswith(token, F.lit(p)) for p in KEY_PREFIXES]), 1)
    context = F.when(span["before"].rlike(CONTEXT), 1).when(span["before"].rlike(r"[a-z]\x20$"), -1)
    varied = F.when(changes >= 5, 1).when(changes <= 2, -1)
    return [F.coalesce(vote, F.lit(0)) for vote in (form, known, context, varied)]


def _features(span: Column) -> list[Column]:
    """What the final classifier sees of a token, each 0 or 1."""
    token, votes = span["match"], _votes(span)
    flags = [vote == 1 for vote in votes] + [vote == -1 for vote in votes]
    flags += [F.length(token) >= 32, token.rlike("^[0-9a-f]+$"), token.rlike("[a-z]") & token.rlike("[A-Z]")]
    return [flag.cast("int") for flag in flags]


@dataclass(frozen=True)
class SecretModel:
    """A logistic classifier of tokens."""

    bias: float
    weights: list[float]


def _reliabilities(patterns: list[tuple[list[int], float]], rounds: int = 50) -> list[float]:
    """Probability of a credential for each vote pattern, by expectation-maximisation.

    Each labeler has a chance of each vote on credentials and on other tokens. The start is the
    majority vote; a small count added to every vote keeps chances from 0 and 1.
    """
    belief = [1 / (1 + math.exp(-2 * sum(votes))) for votes, _ in patterns]
    for _ in range(rounds):
        sides = ([b * n for b, (_, n) in zip(belief, patterns)], [(1 - b) * n for b, (_, n) in zip(belief, patterns)])
        logs = []
        for side in sides:
            total = sum(side)
            chances = [
                {v: (sum(w for w, (votes, _) in zip(side, patterns) if votes[k] == v) + 0.5) / (total + 1.5) for v in (-1, 0, 1)}
                for k in range(len(patterns[0][0]))
            ]
            share = (total + 1) / (sum(map(sum, sides)) + 2)
            logs.append([math.log(share) + sum(math.log(c[v]) for c, v in zip(chances, votes)) for votes, _ in patterns])
        belief = [1 / (1 + math.exp(min(500.0, other - own))) for own, other in zip(*logs)]
    return belief


def _fit(rows: list[tuple[list[int], float, float]], steps: int = 500) -> SecretModel:
    """Logistic regression on (features, number of tokens, share of credentials)."""
    size, total = len(rows[0][0]), sum(n for _, n, _ in rows)
    bias, weights = 0.0, [0.0] * size
    for _ in range(steps):
        slope, slopes = 0.0, [0.001 * w for w in weights]
        for flags, n, share in rows:
            gap = (1 / (1 + math.exp(-bias - sum(w for w, f in zip(weights, flags) if f))) - share) * n / total
            slope += gap
            slopes = [s + gap * f for s, f in zip(slopes, flags)]
        bias -= 2 * slope
        weights = [w - 2 * s for w, s in zip(weights, slopes)]
    return SecretModel(bias, weights)


def train_secrets(tokens: DataFrame) -> SecretModel:
    """Train on the column ``token`` (match, before) of all tokens, without any labels."""
    token = F.col("token")
    counts = tokens.groupBy(F.array(*_votes(token)).alias("votes"), F.array(*_features(token)).alias("flags")).count()
    rows = [(list(r["votes"]), list(r["flags"]), float(r["count"])) for r in counts.collect()]
    if not rows:
        return SecretModel(-10.0, [0.0] * 11)
    rows.sort()
    belief = _reliabilities([(votes, n) for votes, _, n in rows])
    return _fit([(flags, n, b) for (_, flags, n), b in zip(rows, belief)])


@passing_others("doc_id", "text")
def find_personal_data(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``spans``: an array of (kind, start, end), by kind, then by start.

    Kinds are those of KINDS, in that order. Places count code points; the end is exclusive. Spans of one
    kind don't overlap; those of different kinds may. A card number has 13 to 19 digits with a right
    check digit, a phone number 9 to 15 digits, and an IP address parts up to 255. NULL and empty texts
    have no spans.
    """
    text = F.coalesce("text", F.lit(""))
    kept = [c for c in docs.columns if c not in ("text", "spans")]
    rules = {"email": (EMAIL, _always), "ip": (IP, _is_ip), "card": (CARD, _is_card), "phone": (PHONE, _is_phone)}

    def named(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    fixed = F.concat(*[named(kind, _spans(text, *rule)) for kind, rule in rules.items()])
    found = settle(docs.select(*kept, fixed.alias("_fixed"), _spans(text, TOKEN, _always).alias("_tokens")))
    model = train_secrets(found.select(F.explode("_tokens").alias("token")))

    def is_secret(token: Column) -> Column:
        terms = [F.lit(w) * f for w, f in zip(model.weights, _features(token))]
        return sum(terms, F.lit(model.bias)) > 0

    return found.select(*kept, F.concat("_fixed", named("secret", F.filter("_tokens", is_secret))).alias("spans"))
