"""Surrogates for personal data in texts.

Finds e-mail and IP addresses, phone, card, account and social security numbers, access
tokens and personal names. A name is told by a listed given name, or by a title
or an introduction before it. Each is replaced by a made-up value of the same kind
and format, drawn with a secret key from the value alone. So one value has the
same surrogate everywhere, a given name keeps its gender and script, and a card
or account number has valid check digits. Surrogates that two values share, or that are
themselves a value in the texts, are drawn again until all are distinct. Names
and mail addresses grow by a syllable each time, so that enough are left.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from therapy_analytics.llm.given_names import ALSO_WORDS, GIVEN_NAMES
from therapy_analytics.llm.staging import staged

#: Draws of a number in its own format before it gets an extension.
MOST_DRAWS = 12
#: Syllables of made-up surnames by script.
SYLLABLES = {
    "latin": ["ba", "den", "fo", "gar", "hil", "ka", "lor", "mi", "nes", "pol", "ra", "sten", "ta", "ver", "wil", "zo"],
    "cyrillic": ["ба", "ве", "гор", "де", "ка", "ле", "ми", "нов", "по", "ра", "се", "та", "фе", "ха", "че", "ши"],
    "greek": ["βα", "γου", "δα", "ζα", "κα", "λα", "μα", "νι", "πα", "ρι", "σα", "τα", "φι", "χα", "θε", "μπε"],
}


def _one_of(names: list[str]) -> str:
    """Pattern of all names, as a tree of letters, so that a word is not tried against each."""
    tails = {name[0]: [n[1:] for n in names if n[:1] == name[0]] for name in names if name}
    if not tails:
        return ""
    return f"(?:{'|'.join(letter + _one_of(rest) for letter, rest in tails.items())})" + "?" * ("" in names)


_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
#: Names written in capitals count only before a surname in capitals.
_CAPITALS = _one_of(sorted({name.upper() for name in _NAMES if name not in ALSO_WORDS}))
_GIVEN = _one_of(_NAMES)
_SURE = _one_of([name for name in _NAMES if name not in ALSO_WORDS])
_TITLE = r"(?:(?:Mr|Mrs|Ms|Dr|Prof)\.?|Miss|Herr|Frau|Monsieur|Madame|[Mm]y name is)"
#: How access tokens of common services begin.
_KEY_START = r"(?:A[KS]IA(?=[0-9A-Z]{16})|AIza|eyJ|gh[oprsu]_|github_pat_|glpat-|hf_|npm_|[rs]k_(?:live|test)_|sk-|xox[abeoprs]-)"
_HEX = "[0-9A-Fa-f]"
#: Kinds of personal data and their patterns; the first that fits a place counts. Parts that may
#: repeat without end are possessive, because Java's matcher recurses for each repeat otherwise.
PATTERNS = {
    "email": r"[\p{L}\p{N}_.+%-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "token": r"(?=[A-Fa-f]*+[0-9])(?=[0-9]*+[A-Fa-f])[0-9A-Fa-f]{32,}+(?![\p{L}\p{N}])",
    "key": rf"{_KEY_START}(?=[A-Za-z_-]*+[0-9])[0-9A-Za-z_-]{{16,}}+(?:\.[0-9A-Za-z_-]+)*+",
    # Short forms begin with four digits in every range that is given out.
    "ipv6": rf"(?=[A-Fa-f:]*+[0-9])(?:{_HEX}{{1,4}}(?::{_HEX}{{1,4}}){{7}}|[23Ff]{_HEX}{{3}}(?::{_HEX}{{1,4}}){{0,6}}::(?:{_HEX}{{1,4}}(?::{_HEX}{{1,4}}){{0,5}})?)(?![\p{{L}}\p{{N}}:])",
    "ip": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])",
    "phone": r"(?=[+(0-9])(?:(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{3}[ .-]?[0-9]{4}|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){3,4}|[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}|(?<![0-9] )[2-9][0-9]{2} [0-9]{3} [0-9]{4}(?! [0-9])|0[1-9][0-9]{1,3}[ /][0-9]{6,8}(?! [0-9]))(?![0-9])",
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": r"[0-9](?:[ -]?[0-9]){12,18}(?![0-9])",
    # Digits follow the bank's first four characters in nearly all countries.
    "iban": r"[A-Z]{2}[0-9]{2}(?= ?[0-9A-Z]{4} ?[0-9]{4})(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?![\p{L}\p{N}])",
    "given": rf"(?=\p{{Lu}})(?:{_SURE}(?!\p{{L}})|{_one_of(sorted(ALSO_WORDS))}(?= (?:\p{{Lu}}\. )?(?:\p{{Lu}}['’])?\p{{Lu}}\p{{Ll}})|(?=\p{{Lu}}{{2}}){_CAPITALS}(?= (?:\p{{Lu}}\. )?(?:\p{{Lu}}['’])?\p{{Lu}}{{2}}))",
    "surname": rf"(?=\p{{Lu}})(?:(?<=(?:{_GIVEN}(?: \p{{Lu}}\.)?|{_TITLE}(?: \p{{Lu}}\p{{L}}{{1,20}})?) )|(?=(?:\p{{Lu}}['’])?\p{{Lu}}{{2}})(?<={_CAPITALS}(?: \p{{Lu}}\.)? ))(?:\p{{Lu}}['’])?\p{{Lu}}\p{{L}}++(?:-\p{{Lu}}\p{{L}}++)*+",
}
#: Any of them, from the start of a word or number on.
ANY = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(PATTERNS.values())})"


def _kind(value: Column) -> Column:
    whole = [(kind, rf"^(?:{pattern})$") for kind, pattern in (PATTERNS | {"given": f"{_GIVEN}|{_CAPITALS}"}).items() if kind != "surname"]
    out = F
    for kind, pattern in whole:
        out = out.when(value.rlike(pattern), kind)
    return out.otherwise("surname")


def _drawn(digest: Column, at: Column, below: Column | int) -> Column:
    """Number under a bound, from the digest's place for one character."""
    return F.conv(F.substring(digest, F.pmod(at, F.lit(60)) + 1, F.lit(4)), 16, 10).cast("int") % below


def _pick(options: list[str], at: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, options)), at.cast("int") + 1)


def _syllables(script: str, digest: Column, count: Column) -> Column:
    """So many syllables of a script, drawn from the digest."""
    parts = SYLLABLES[script]
    return F.array_join(F.transform(F.sequence(F.lit(1), count), lambda i: _pick(parts, _drawn(digest, 4 * i, len(parts)))), "")


def _letters(value: Column, digest: Column, letters: str) -> Column:
    """Each digit and ASCII letter drawn anew, by its own kind; the rest stays."""

    def one(char: Column, at: Column) -> Column:
        upto = len(letters)
        low = F.substring(F.lit(letters), _drawn(digest, at, upto) + 1, F.lit(1))
        return F.when(char.rlike("[0-9]"), _drawn(digest, at, 10).cast("string")).when(char.rlike(r"\p{Lu}"), F.upper(low)).when(char.rlike(r"\p{L}"), low).otherwise(char)

    return F.array_join(F.transform(F.split(value, ""), one), "")


def _check_sum(digits: Column) -> Column:
    """Luhn sum of a digit string."""

    def one(char: Column, at: Column) -> Column:
        twice = char.cast("int") * F.when((F.length(digits) - at) % 2 == 0, 2).otherwise(1)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.transform(F.split(digits, ""), one), F.lit(0), lambda a, b: a + b)


def _with_check_digits(iban: Column) -> Column:
    """An account number with its two check digits made right: the whole leaves 1 when divided by 97."""

    def one(rest: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    plain = F.regexp_replace(iban, " ", "")
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 2), F.lit("00"))
    check = F.lpad((98 - F.aggregate(F.split(turned, ""), F.lit(0), one)).cast("string"), 2, "0")
    return F.concat(F.substring(iban, 1, 2), check, F.substring(iban, F.lit(5), F.length(iban)))


def _surrogate(kind: Column, value: Column, attempt: Column, digest: Column, turn: int) -> Column:
    email = F.concat(_letters(F.regexp_extract(value, r"^(.*)\.[^.]+$", 1), digest, "abcdefghijklmnopqrstuvwxyz"), F.regexp_extract(value, r"(\.[^.]+)$", 1))
    email = F.when(attempt == 0, email).otherwise(F.concat(_syllables("latin", digest, F.greatest(attempt, F.lit(1))), email))
    octets = F.array_join(F.transform(F.split(value, r"\."), lambda _, at: (_drawn(digest, at * 4, 254) + 1).cast("string")), ".")
    country = F.regexp_extract(value, r"^(\+[0-9]{1,3}(?=[ .(-])|0)", 1)
    phone = F.concat(country, _letters(F.substring(value, F.length(country) + 1, F.length(value)), digest, "x"))
    digits = _letters(value, digest, "x")
    plain = F.regexp_replace(digits, "[ -]", "")
    last = F.pmod(F.substring(plain, F.lit(-1), F.lit(1)).cast("int") - _check_sum(plain), F.lit(10))
    valid = F.concat(F.substring(digits, F.lit(1), F.length(digits) - 1), last.cast("string"))
    card = F.when(_check_sum(F.regexp_replace(value, "[ -]", "")) % 10 == 0, valid).otherwise(digits)
    moved = {}
    for names in GIVEN_NAMES.values():
        step = turn % (len(names) - 1) + 1
        moved |= {name: names[(i + step) % len(names)] for i, name in enumerate(names)}
    moved |= {name.upper(): other.upper() for name, other in moved.items()}
    given = F.element_at(F.create_map(*[F.lit(name) for pair in moved.items() for name in pair]), value)
    made = {script: _syllables(script, digest, attempt + 4) for script in SYLLABLES}
    cyrillic = F.concat(made["cyrillic"], F.when(value.rlike("(?:ва|на|ая)$"), "ва").otherwise("в"))
    greek = F.concat(made["greek"], F.when(value.rlike("[ςΣ]$"), "ς").otherwise(""))
    surname = F.when(value.rlike(r"\p{IsCyrillic}"), cyrillic).when(value.rlike(r"\p{IsGreek}"), greek).otherwise(made["latin"])
    surname = F.initcap(surname)
    surname = F.when(value == F.upper(value), F.upper(surname)).otherwise(surname)
    token = _letters(value, digest, "abcdef")
    start = F.regexp_extract(value, f"^{_KEY_START}", 0)
    api_key = F.concat(start, _letters(F.substring(value, F.length(start) + 1, F.length(value)), digest, "abcdefghijklmnopqrstuvwxyz"))
    iban = F.concat(F.substring(value, 1, 4), _letters(F.substring(value, F.lit(5), F.length(value)), digest, "abcdefghijklmnopqrstuvwxyz"))
    # Written in full, so that short addresses never run out.
    groups = F.transform(F.sequence(F.lit(1), F.lit(7)), lambda i: F.substring(digest, 4 * i + 1, F.lit(4)))
    ipv6 = F.concat_ws(":", F.substring_index(value, ":", 1), groups)
    numbers = F.when(kind == "ip", octets).when(kind == "phone", phone).when(kind == "card", card).when(kind == "iban", _with_check_digits(iban)).otherwise(token)
    # A short format can run out of free numbers, so late ones get an extension.
    numbers = F.when((attempt < MOST_DRAWS) | (kind == "token"), numbers).otherwise(F.concat_ws("-", numbers, attempt.cast("string")))
    return (
        F.when(kind == "email", email).when(kind == "key", api_key).when(kind == "ipv6", ipv6)
        .when(kind == "given", given).when(kind == "surname", surname).otherwise(numbers)
    )


def surrogates(values: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct value: value, surrogate.

    No two values share one, and none is itself among the values, except that
    given names change places within their row.
    """
    turn = int.from_bytes(key.encode(), "big")
    digest = F.sha2(F.concat_ws("|", F.lit(key), "attempt", "value"), 256)
    drawn = values.select("value").distinct().withColumn("kind", _kind(F.col("value"))).withColumn("attempt", F.lit(0))
    while True:
        drawn = staged(drawn.withColumn("surrogate", _surrogate(F.col("kind"), F.col("value"), F.col("attempt"), digest, turn)), "surrogates")
        first = F.row_number().over(Window.partitionBy("surrogate").orderBy("attempt", "value")) == 1
        taken = drawn.select(F.col("value").alias("surrogate"), F.lit(True).alias("taken"))
        checked = drawn.withColumn("first", first).join(taken, "surrogate", "left")
        again = (F.col("kind") != "given") & (~F.col("first") | F.col("taken").isNotNull())
        checked = staged(checked.select("value", "kind", (F.col("attempt") + again.cast("int")).alias("attempt"), again.alias("again")), "checked")
        if not checked.where("again").take(1):
            return drawn.select("value", "surrogate")
        drawn = checked.drop("again")


def replace_private_data(docs: DataFrame, key: str) -> DataFrame:
    """docs with the personal data in column text replaced by surrogates.

    All other columns stay as they are, whatever their names, and so do texts
    without personal data, null and empty texts. Equal rows get equal results.
    """
    text = F.col("row.text")
    rows = docs.select(F.struct("*").alias("row"))
    # The search takes most of the time, so its result is kept beside all rows.
    searched = staged(rows.withColumn("found", F.regexp_extract_all(text, F.lit(ANY), F.lit(0))), "searched")
    clean = searched.where("found is null or size(found) = 0").select("row")
    found = searched.where("size(found) > 0")
    same = [F.xxhash64("row.text").alias("hash"), F.hash("row.text").alias("hash2")]
    values = found.select(*same, F.explode("found").alias("value")).distinct()
    mapped = values.join(surrogates(values, key), "value").groupBy("hash", "hash2")
    mapped = mapped.agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("new"))
    between = F.split(text, ANY, -1)
    joined = F.array_join(F.zip_with(between, "found", lambda a, b: F.concat(a, F.coalesce(F.element_at("new", b), F.lit("")))), "")
    changed = found.select("*", *same).join(mapped, ["hash", "hash2"]).select(F.col("row").withField("text", joined).alias("row"))
    return clean.union(changed).select("row.*")
