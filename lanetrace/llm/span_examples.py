"""Synthetic annotated sentences for bootstrapping a span classifier without labelled data."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    inline,
    length,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    size,
    struct,
    substring,
    transform,
    try_element_at,
    xxhash64,
)

# Each of these placeholders in a pattern is replaced by a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "~": string.ascii_lowercase,
    "<": string.ascii_uppercase,
    "^": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}

_NO_CUE = [""]
_CODE_CUES = [
    "order ",
    "invoice no. ",
    "serial ",
    "tracking number ",
    "part ",
    "ref: ",
    "total ",
]
_DATES = ["19##-0#-1#", "1#/0#/19##", "2#.0#.20##", "#/#/##"]
_TOKENS = ["%" * 18, "%" * 32, "%" * 40, "*" * 24]
_NUMBERS = ["#######", "#########", "##########", "### ## ####", "9## ### ####"]
_CARDS = [
    "4### #### #### ####",
    "5###-####-####-####",
    "4###.####.####.####",
    "4" + "#" * 15,
]
_WORDS = ["~~~~~~", "~~~~~~~~", "<~~~~~~", "~~~~~~~~~~~~"]
_NAMES = ["<~~", "<~~~~~~", "<~ <~~~", "<~~~~ <~~~~~~", "<~~~ <~~~~-<~~~~~"]
_STREETS = ["## <~~~~ Street", "#### <~~ <~~~~~ Ave", "# <~~~~~~ Road", "### <~~ Lane"]
_FOREIGN_STREETS = [
    "##, rue de <~~~~~",
    "<~~~~~straße ##",
    "<~~~weg #",
    "Calle <~~~~~, ##",
]

# Each template is (PII kind or None for non-PII, possible preceding cues, value patterns).
_TEMPLATES = (
    (
        "email",
        ["", "write to ", "mail: ", "contact "],
        [
            "~~~~ at ~~~~~~ dot com",
            "~~~.~~~~ [at] ~~~~~ [dot] org",
            "~~~~~##(at)~~~~~.net",
            "~~~~~~ AT ~~~~ DOT ~~~ DOT edu",
        ],
    ),
    (
        "ip",
        ["", "host ", "IP: "],
        ["2001:db8:%%%%:%%:%%%:%%%%:%%%%:%%%%", "2001:db8::%%%%:%%%"],
    ),
    ("card", ["card ", "Visa: ", "paid with card no. "], _CARDS),
    (
        "phone",
        ["", "", "call ", "Tel: ", "phone "],
        [
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0## #### ####",
            "0# ## ## ## ##",
        ],
    ),
    (
        "phone",
        ["call ", "Tel: ", "mobile ", "fax "],
        ["##########", "###-####", "9## ### ####"],
    ),
    (
        "phone",
        [
            "ring us on ",
            "her number was ",
            "dial ",
            "phone ####### and ",
            "Fax ##########, or ",
        ],
        ["##########", "### ### ####", "########"],
    ),
    ("national_id", ["", "SSN ", "social security no. "], ["###-##-####"]),
    ("national_id", ["SSN: ", "tax id ", "passport "], ["#########", "### ## ####"]),
    (
        "iban",
        ["", "IBAN ", "bank account: "],
        [
            "DE## #### #### #### #### ##",
            "GB##<<<<" + "#" * 14,
            "ES## #### #### #### #### ####",
        ],
    ),
    (
        "birth_date",
        ["born ", "born on ", "date of birth: ", "DOB ", "birthday falls on "],
        _DATES,
    ),
    (
        "secret",
        ["", "", "key "],
        ["AKIA" + "^" * 16, "AKIA" + "<" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32],
    ),
    ("secret", ["password=", 'api_key = "', "token: ", "secret='", "Bearer "], _TOKENS),
    (
        "secret",
        ["password=", "password: ", "pwd="],
        ["~~~~~~##", "<~~~~#!~~", "*" * 12],
    ),
    (
        "name",
        ["Mr ", "Mrs. ", "Dr. ", "Frau ", "Dear ", "my name is ", "Full name: "],
        _NAMES,
    ),
    (
        "address",
        ["", "", "lives at ", "ship to ", "Address: "],
        [*_STREETS, *_FOREIGN_STREETS],
    ),
    # Hard negatives: the cue is a substring of another word, or refers to something else.
    (
        None,
        ["locally ", "hotel ", "during ", "stubborn ", "airborne by ", "postcard "],
        _NUMBERS,
    ),
    (None, ["typically ", "unborn until ", "rebirth of "], [*_DATES, "########"]),
    (
        None,
        ["a key point: ", "secret of it: ", "monkey says: ", "token gesture: "],
        _WORDS,
    ),
    (None, ["call about order ", "phone model, serial ", "card game, part "], _NUMBERS),
    (None, ["file name: ", "product name: ", "brand name is "], _NAMES),
    (
        None,
        ["Dear "],
        ["Customer", "Readers", "Friend", "Colleagues", "Sir", "Madam", "Team"],
    ),
    (None, ["top ", "version ", "part "], _STREETS),
    (
        None,
        _CODE_CUES,
        [*_NUMBERS, *_CARDS, "###-##-####", "###-###-####", "<<##<<<<########"],
    ),
    (
        None,
        _NO_CUE,
        [*_NUMBERS, "##.##", "19## 20##", "#.##.#", "## ###", "1##-1##", "#.######"],
    ),
    (
        None,
        _NO_CUE,
        [*_CARDS, "9##.3##.##.###", "1##.##.###.##", "##.##.##.##", "#" * 20],
    ),
    (None, ["ISBN ", "version "], ["978-#-##-######-#", "##.#.####", "#.##.##"]),
    (None, ["", "on ", "published ", "updated: "], _DATES),
    (None, ["", "at ", "time: "], ["1#:2#:3#", "#:0#:5#", "std::%%%"]),
    (None, ["", "commit ", "checksum: ", "id="], _TOKENS[:3]),
    (
        None,
        _NO_CUE,
        ["<" * 16, "<" * 18, "<" * 20, "<" * 26, "~~~~~-~~~~~~-20##", "~" * 16 + "#"],
    ),
    (
        None,
        ["note: ", "name=", 'title = "', "said: "],
        ["~~~~~~", "<~~~~~~~~", "~~~~~##"],
    ),
    (None, _NO_CUE, ["look at ~~~ dot ~~~~~", "~~~~ at ~~~~~ dot ~~~~"]),
)

_FILLERS = [
    "",
    "and the ",
    "~~~~ ~~ ~~~~~, ",
    "<~~~~ ~~~~~~~. ",
    "~~~ ~~~~~~ ~~ ~~~~~~~~ ~~~~~ ",
]
_ENDINGS = ["", ".", " and ~~~~.", ", ~~~~~ ~~.", " <~~~ ~~~~~~", '" ~~~', "\n~~~~"]


def generate_synthetic_examples(
    spark: SparkSession, n_rows: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate sentences with one random value each, labelled in ``spans`` (empty for non-PII)."""

    def random_index(count: Column, *salts) -> Column:
        return pmod(xxhash64("id", lit(seed), *map(lit, salts)), count).cast("int")

    def render_random_pattern(patterns: Column, salt: str) -> Column:
        def render_char(symbol, position):
            alphabet = coalesce(try_element_at(alphabets, symbol), symbol)
            return substring(
                alphabet, random_index(length(alphabet), salt, position) + 1, 1
            )

        symbols = regexp_extract_all(
            patterns[random_index(size(patterns), salt)], lit("(?s)."), 0
        )
        return array_join(transform(symbols, render_char), "")

    alphabets = map_from_arrays(lit(list(_ALPHABETS)), lit(list(_ALPHABETS.values())))
    templates = array(*(struct(*map(lit, template)) for template in _TEMPLATES)).cast(
        "array<struct<kind: string, cues: array<string>, shapes: array<string>>>"
    )
    sampled_template = F.slice(
        templates, random_index(lit(len(_TEMPLATES)), "template") + 1, 1
    )
    parts = spark.range(n_rows).select("id", inline(sampled_template))
    parts = parts.select(
        "kind",
        concat(
            render_random_pattern(lit(_FILLERS), "filler"),
            render_random_pattern(col("cues"), "cue"),
        ).alias("head"),
        render_random_pattern(col("shapes"), "value").alias("value"),
        render_random_pattern(lit(_ENDINGS), "ending").alias("tail"),
    )
    span = "named_struct('kind', kind, 'start', length(head), 'end', length(head) + length(value))"
    spans = f"filter(array({span}), it -> kind IS NOT NULL) AS spans"
    return parts.selectExpr("concat(head, value, tail) AS text", spans)
