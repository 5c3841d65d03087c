"""Synthetic training labels for the PII tagger, for use when no annotated data is available.

Corpus passages are labelled by pattern matching, and surrogate names, numbers and hard negatives are injected into
them: first with context cues, then again without. The tagger learns the cues from the first mention, and learns
from the repeat mentions that a label propagates. All names and numbers here are randomly generated.
"""

import random
import re
from collections import Counter
from string import Formatter

from patronlens.llm.personal_patterns import pattern_spans

# PII label for each slot in the templates below. Unlisted slots are not PII.
_SLOT_KINDS = {
    "first": "name",
    "last": "name",
    "lower_first": "name",
    "lower_last": "name",
    "uncased_name": "name",
    "email": "email",
    "masked_email": "email",
    "ip": "ip",
    "card": "card",
    "card_end": "card",
    "phone": "phone",
    "area_phone": "phone",
    "local_phone": "phone",
}

# Context cues that precede a name, phone number or card number, and words that precede hard negatives.
_TITLES = "Mr|Mr.|Mrs|Mrs.|Ms|Ms.|Miss|Dr|Dr.|Prof.|Professor|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr.|Sra."
_SALUTATIONS = "Dear|Hi|Hello|Regards,|Sincerely,|Hallo|Liebe|Lieber|Bonjour|Cher|Chère|Hola|Estimado|Estimada"
_NAME_PREFIXES = "My name is|my name is|Name:|Author:|Contact:|Patient:|Signed:|ich heiße|je m'appelle|me llamo|Nom:|Nombre:"
_PHONE_WORDS = "Tel:|Tel.|Phone:|phone|phone number|Mobile:|Fax:|call|Call|reach me at|Telefon:|Téléphone:|Teléfono:"
_CARD_WORDS = (
    "card|Card:|card number|credit card|Visa|Mastercard|Kreditkarte|carte|tarjeta"
)
_PLACE_WORDS = "in|to|near|from|the|is|at|and|by|city of|Lake|Project|nach|dans|desde"
_NUMBER_WORDS = (
    "order|Order|order number|invoice|ticket|part|serial number|page|in|is|at"
)


def _prefix_mentions(prefixes: str, *mentions: str) -> list[str]:
    return [
        f"{prefix} {mention}" for prefix in prefixes.split("|") for mention in mentions
    ]


# Each entry is (first-mention templates, repeat-mention templates).
_MENTION_TEMPLATES = (
    (_prefix_mentions(_TITLES, "{last}"), ["{last}", "{last}'s", "{lower_last}"]),
    (
        _prefix_mentions(_SALUTATIONS, "{first}"),
        ["{first}", "{first}'s", "{lower_first}"],
    ),
    (
        _prefix_mentions(f"{_TITLES}|{_SALUTATIONS}", "{first} {last}"),
        ["{first}", "{last}", "{first} {last}"],
    ),
    (
        _prefix_mentions(_NAME_PREFIXES, "{first} {last}"),
        ["{first}", "{last}", "{first} {last}", "{lower_first} {lower_last}"],
    ),
    (
        _prefix_mentions(
            f"{_TITLES}|{_SALUTATIONS}|{_NAME_PREFIXES}", "{uncased_name}"
        ),
        ["{uncased_name}"],
    ),
    (
        _prefix_mentions(_PLACE_WORDS, "{uncased_word}"),
        ["{uncased_word}", "{uncased_phrase}"],
    ),
    (
        ["{email}", "<{email}>", "write to {email}"],
        ["{first}", "{first} {last}", "{email}"],
    ),
    (["{masked_email}", "{ip}", "from {ip}"], []),
    (
        _prefix_mentions("{place}", "{ip}", "{phone}", "{email}")
        + _prefix_mentions("{ip}|{phone}|{email}", "{place}", "{serial}"),
        [],
    ),
    (["{phone}", "call {phone}"], ["{area_phone}", "{local_phone}"]),
    (
        _prefix_mentions(_PHONE_WORDS, "{area_phone}", "{local_phone}"),
        ["{local_phone}"],
    ),
    (
        _prefix_mentions(_CARD_WORDS, "{card}"),
        ["{card}", "ending {card_end}", "ending in {card_end}"],
    ),
    (
        _prefix_mentions(_PLACE_WORDS, "{place}", "{place} {thing}"),
        ["{place}", "{place}'s", "{place} {thing}"],
    ),
    (_prefix_mentions(_PLACE_WORDS, "{place}"), ["{place}", "{lower_place}"]),
    (["{thing}. {place}"], ["{place}", "{lower_place}"]),
    (
        ["{place}", "{place} {thing}", "{shout}"],
        ["{place}", "{thing}", "{lower_place}"],
    ),
    (["{place} {thing}", "{place} {thing} {brand}"], ["{place}", "{thing}", "{brand}"]),
    (["{brand}"], ["{place}", "{thing}", "{brand}", "{brand}'s"]),
    (
        _prefix_mentions(_NUMBER_WORDS, "{code}", "{year}", "{serial}"),
        ["{code}", "{year}"],
    ),
    (
        ["{code}", "{year}", "{date}", "version {version}", "{amount}", "{tag}"],
        ["{year}", "{amount}"],
    ),
    (
        _prefix_mentions(
            "{place}", "{tag}", "{thing}={tag}", "{code}", "{date}", "{serial}"
        ),
        ["{thing} {tag}", "{tag} {brand}"],
    ),
    (_prefix_mentions("Dear|Hi|Hello", "Sir", "Customer", "Team", "All", "World"), []),
)
_TEMPLATES_PER_PASSAGE = 9
# Code point ranges of Arabic, Devanagari and Chinese characters.
_UNCASED_SCRIPTS = range(0x0627, 0x063B), range(0x0915, 0x0929), range(0x4E00, 0x5E00)
_WORD_START = re.compile(r"(?<=\s)(?=[^\W\d])")


def inject_surrogates(
    passage: str, rng: random.Random
) -> tuple[str, list[tuple[str, int, int]]]:
    """Inject surrogate mentions into a passage and return the new text with its (kind, start, end) PII spans."""
    offsets = [0, *(match.start() for match in _WORD_START.finditer(passage))]
    insertions = []
    for first_mentions, repeat_mentions in rng.sample(
        _MENTION_TEMPLATES, _TEMPLATES_PER_PASSAGE
    ):
        slot_values = _generate_slot_values(rng)
        templates = [
            rng.choice(first_mentions),
            *rng.choices(repeat_mentions, k=rng.randrange(4) if repeat_mentions else 0),
        ]
        insertions += [
            (rng.choice(offsets), template, slot_values) for template in templates
        ]
    insertion_counts = Counter(offset for offset, _, _ in insertions)

    text, spans, cursor = "", [], 0
    for offset, template, slot_values in sorted(
        insertions, key=lambda insertion: insertion[0]
    ):
        text = text + passage[cursor:offset]
        cursor = offset
        for literal, slot, _, _ in Formatter().parse(template):
            text += literal
            if slot in _SLOT_KINDS:
                spans.append(
                    (_SLOT_KINDS[slot], len(text), len(text) + len(slot_values[slot]))
                )
            text += slot_values.get(slot, "")
        # Only a lowercase word may follow without a delimiter; anything else would look like part of the mention.
        join_with_space = (
            insertion_counts[offset] == 1
            and passage[offset : offset + 1].islower()
            and rng.random() < 0.7
        )
        text += " " if join_with_space else rng.choice([", ", ". ", ",\n", "\n"])
    text += passage[cursor:]
    return text, spans + pattern_spans(text)


def _generate_slot_values(rng: random.Random) -> dict[str, str]:
    def random_word() -> str:
        syllables = (
            rng.choice("bcdfghjklmnprstvwz") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )
        return "".join(syllables).title()

    def random_uncased_word() -> str:
        return "".join(
            map(chr, rng.choices(rng.choice(_UNCASED_SCRIPTS), k=rng.randint(3, 5)))
        )

    def random_digits(*formats: str) -> str:
        return re.sub("#", lambda _: str(rng.randrange(10)), rng.choice(formats))

    first, last, local_phone = (
        random_word(),
        random_word(),
        random_digits("###-####", "###-####", "#######", "###.####"),
    )
    area_phone = random_digits("(###) ", "###-", "0## ", "0###/") + local_phone
    card = random_digits("#### #### #### ####", "####-####-####-####", "#" * 16)
    place = random_word()
    return {
        "first": first,
        "last": last,
        "lower_first": first.lower(),
        "lower_last": last.lower(),
        "uncased_name": random_uncased_word(),
        "uncased_word": random_uncased_word(),
        "uncased_phrase": " ".join(random_uncased_word() for _ in range(3)),
        "email": f"{first}{rng.choice(['', '.' + last, '_' + last, random_digits('##')])}@{random_word()}.example".lower(),
        "masked_email": f"{random_word()}{rng.choice(['[at]', '(at)'])}{random_word()}.example".lower(),
        "ip": ".".join(str(rng.randrange(256)) for _ in range(4)),
        "card": card,
        "card_end": card[-4:],
        "phone": random_digits("+# (###) ", "+## ## ", "+#-###-") + local_phone,
        "area_phone": area_phone,
        "local_phone": local_phone,
        "place": place,
        "lower_place": place.lower(),
        "thing": random_word(),
        "brand": random_word(),
        "shout": random_word().upper(),
        "code": random_digits(
            "###-####", "#######", "###", "(###)", "#####", "###.####", "####-####"
        ),
        "serial": random_digits("#" * 16, "#" * 10, "#### ####"),
        "year": random_digits("19##", "20##"),
        "date": random_digits("20##-0#-1#", "1#.0#.20##", "0#/1#/20##"),
        "version": random_digits("#.#.#", "#.##"),
        "amount": random_digits("#", "##", "##.##", "#,###"),
        "tag": "".join(rng.choices("0123456789abcdef", k=rng.randint(6, 40))),
    }
