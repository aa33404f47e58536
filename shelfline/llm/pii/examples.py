"""Synthetic sentences containing PII and hard negatives, for training when no labelled data is available.

All values are random. In a format string, ``#`` is a placeholder for a digit, ``!`` for a digit from 2 to 9, ``~`` for
a hexadecimal digit and ``?`` for a letter.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    concat,
    get,
    length,
    lit,
    map_from_arrays,
    pmod,
    size,
    split,
    transform,
    try_element_at,
    xxhash64,
)


class _ExampleTemplate(NamedTuple):
    """Template for one ``kind`` of PII, or for negative examples if ``kind`` is None.

    ``shapes`` lists the value formats and ``leads`` the phrases that may precede a value. Both are pipe-delimited.
    """

    kind: str | None
    shapes: str
    leads: str


_EXAMPLE_TEMPLATES = [
    _ExampleTemplate(
        "email",
        "????.?????@?????.com|???##@????.??|??é??@???ü?.org|????? [at] ???? [dot] net"
        "|????(at)??????.??|???? @ ????.edu",
        "||email: |contact |write to |courriel : |correo ",
    ),
    _ExampleTemplate(
        "ip",
        "1##.##.1##.#|##.#.##.1##|2001:db8:~~~~:~~~~:~~~~:~~~:~~~~:~~~~|fe80::~~~~:~~~~|2a0#:~~~:~~::~|2~~~:~~~~::~~~",
        "||IP |client |login from |host ",
    ),
    _ExampleTemplate(
        "card",
        "################|################|#### #### #### ####|####-####-####-####|####.####.####.####"
        "|3### ###### #####",
        "|||card |card number: |Visa |Karte |carte |tarjeta ",
    ),
    _ExampleTemplate(
        "card",
        "3##############|4############|6##################",
        "card no. |Amex |Visa |Karte ",
    ),
    _ExampleTemplate(
        "phone",
        "+1 (###) ###-####|+## ### ### ####|+## ## #### ####|(!##) ###-####|!##-###-####|!##.###.####|!## ### ####"
        "|0!# #### ####|0!##/#######|0! ## ## ## ##|+###########",
        "|||phone: |call us at |Tel. |mobile |Telefon |téléphone : |fax ",
    ),
    _ExampleTemplate(
        "phone",
        "##########|0##########|!## ### ###",
        "phone |call |tel: |teléfono |mobile number ",
    ),
    _ExampleTemplate(
        "iban",
        "DE## #### #### #### #### ##|DE####################|FR## #### #### #### #### #### ###"
        "|GB## ABCD #### #### #### ##|ES######################|NL##WXYZ##########",
        "||IBAN |account: |Konto |cuenta ",
    ),
    _ExampleTemplate("ssn", "###-##-####", "||SSN |social security number "),
    _ExampleTemplate(
        None,
        "################|####-####-####-####|#### #### #### ####|###-##-####|###-###-####|##########|###############",
        "order |invoice no. |tracking number: |serial |part |SKU |ref. |id |Bestellung |facture |pedido ",
    ),
    _ExampleTemplate(
        None,
        "978-#-###-#####-#|978##########|1############|20############|##################",
        "||ISBN |timestamp ",
    ),
    _ExampleTemplate(
        None,
        "########|#########|##########|###########|############|###################",
        "||total |id ",
    ),
    _ExampleTemplate(
        None,
        "19##-20##|20##-0#-1# 1#:##:##|1#:##:##|##:##:##.###|19## 19## 20## 20##|# ## # ## ## # ## ##",
        "|in ",
    ),
    _ExampleTemplate(
        None,
        "!## ### ### EUR|## ### ### people|### ### ### bytes|!.###.###.### €|### ### ### ### ###",
        "|total ",
    ),
    _ExampleTemplate(
        None, "1#.0.!###.###|#.##.!###.#|9##.9##.#.#", "|version |build |release "
    ),
    _ExampleTemplate(
        None,
        "3.################|0.##########|##.########|################.##|########.###",
        "|value ",
    ),
    _ExampleTemplate(
        None,
        "~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~|~~~?################?~~~|?################|################?~~"
        "|~~?##########?~|0#########?~~|/????/################|~~~~~~~~-####-####-####-############|??-###-###-####?",
        "|commit |hash ",
    ),
    _ExampleTemplate(
        None,
        "????@2x.png|?????@#.#.#|??é @ #.##|???? @ ##.#|add::face|std::abc|~~:~~:~~",
        "|install |use ",
    ),
]

_PREFIXES = (
    "|Please note |see below:\n|und dann |voir aussi, |as we said. |(|* |room ## "
)
_SUFFIXES = "|.|, thanks| and so on|\n|)|!| bitte| por favor.|*** | 19## - 20##"

_ALPHABETS = {
    "#": "0123456789",
    "!": "23456789",
    "~": "0123456789abcdef",
    "?": "abcdefghijklmnopqrstuvwxyz",
}


def generate_synthetic_examples(spark: SparkSession, count: int = 8_000) -> DataFrame:
    """Generate ``count`` deterministic rows with a ``text`` and its PII ``spans`` (``kind``, ``start``, ``end``)."""
    templates = array(
        *(
            array(*(lit(field).cast("string") for field in template))
            for template in _EXAMPLE_TEMPLATES
        )
    )
    template = _draw(templates, "family")
    parts = spark.range(count).select(
        template[0].alias("kind"),
        concat(
            _fill_placeholders(_choose_option(lit(_PREFIXES), "opening")),
            _choose_option(template[2], "lead"),
        ).alias("before"),
        _fill_placeholders(_choose_option(template[1], "shape")).alias("value"),
        _fill_placeholders(_choose_option(lit(_SUFFIXES), "ending")).alias("after"),
    )
    span = "(kind, length(before) AS start, length(before || value) AS end)"
    return parts.selectExpr(
        "before || value || after AS text",
        f"if(kind IS NULL, array(), array({span})) AS spans",
    )


def _hash_to_index(num_options: Column, *salts: Column | str) -> Column:
    return pmod(xxhash64("id", *map(lit, salts)), num_options).cast("int")


def _draw(options: Column, salt: str) -> Column:
    return get(options, _hash_to_index(size(options), salt))


def _choose_option(options: Column, salt: str) -> Column:
    return _draw(split(options, "[|]"), salt)


def _fill_placeholders(format_string: Column) -> Column:
    alphabets = map_from_arrays(lit(list(_ALPHABETS)), lit(list(_ALPHABETS.values())))

    def fill(symbol: Column, position: Column) -> Column:
        alphabet = coalesce(try_element_at(alphabets, symbol), symbol)
        return alphabet.substr(_hash_to_index(length(alphabet), position) + 1, lit(1))

    return array_join(transform(array_remove(split(format_string, ""), ""), fill), "")
