"""PII entity types, each with its detection pattern, normalization rule and surrogate generator."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    format_string,
    least,
    length,
    lit,
    lower,
    overlay,
    pmod,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    reverse,
    sha2,
    split,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from curbstop.llm.documents import bind_once

# Common given names by gender and script.
GIVEN_NAMES = {
    (
        "female",
        "latin",
    ): """
        Alice Amelia Anna Barbara Camille Carmen Charlotte Chloe Claire Claudia Elena Elizabeth Emily Emma Fatima
        Giulia Hannah Helga Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria
        Marie Mary María Monika Nancy Nathalie Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula
    """.split(),
    (
        "male",
        "latin",
    ): """
        Ahmed Andreas Andrew Antonio Bob Carlos Charles Daniel David Diego François George Giovanni Hans Henry
        Jacques James Javier John Joseph José Juan Jürgen Klaus Luis Lukas Manuel Marco Matthew Michael Miguel
        Mohammed Nicolas Oliver Pablo Paul Pedro Peter Pierre Richard Robert Stefan Thomas William Wolfgang
    """.split(),
    (
        "female",
        "cyrillic",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "male",
        "cyrillic",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("female", "greek"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("male", "greek"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

# Honorifics. Capitalised words that follow one are treated as a name.
TITLES = "Doña Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()

# Name suffixes that indicate gender. Surrogates preserve them.
GENDER_ENDINGS = "a dóttir o ová ska ski son а ев ева ин ина ов ова ская ский я α ας η ης ος ου".split()

# Street name suffixes.
STREET_TYPES = "Ave Avenue Blvd Boulevard Court Drive Lane Ln Place Rd Road St Street Terrace Way".split()

# Pairs of (character class regex, replacement characters). The first matching class is used.
Alphabets = Sequence[tuple[str, str]]
DIGITS: Alphabets = [(r"\d", "0123456789")]
HEX_DIGITS: Alphabets = [(r"\p{XDigit}", "0123456789abcdef")]
CHARACTERS: Alphabets = [
    *DIGITS,
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрст"),
    ("[αάεέηήιίοόυύωώ]", "αεηιοω"),
    (r"\p{IsGreek}", "βγδθκλμνπρτφχ"),
    (r"\p{IsArmenian}", "աբգդեիլկմնոսվտր"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
]

# Uncased letters are not word characters here, so entities are still detected in scripts written without spaces.
ALNUM = r"\p{LC}\d"
NAME_WORD_PATTERN = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}\p{LC}{0,40}+"

# After this many collisions, assume a numeric format is exhausted and prioritize uniqueness over preserving it.
MAX_STRICT_ATTEMPTS = 16


class EntityKind:
    """Base entity type. By default, identities are case-insensitive and surrogates preserve the mention's case."""

    name: str
    pattern: str

    # Cheap prefilter regex that matches part of every mention.
    telltale = r"\d"

    def identity(self, mention: Column) -> Column:
        """Normalize a mention to the canonical form shared by all mentions of the same entity."""
        return lower(mention)

    def propose(
        self, identity: Column, seed: Column, secret: Column, attempt: int
    ) -> Column:
        """Generate a deterministic candidate surrogate from `seed`. Later attempts use a larger value space."""
        raise NotImplementedError

    def render(self, mention: Column, surrogate: Column) -> Column:
        """Format the surrogate to match the original mention."""

        def match_case(letter: Column, index: Column) -> Column:
            original_char = substring(
                mention, least(index + 1, length(mention)), lit(1)
            )
            return when(original_char.rlike(r"\p{Lu}"), upper(letter)).otherwise(letter)

        return array_join(transform(split(surrogate, ""), match_case), "")


class NumericEntity(EntityKind):
    """An entity identified by its digits, ignoring separators."""

    def identity(self, mention: Column) -> Column:
        return _extract_digits(mention)

    def render(self, mention: Column, surrogate: Column) -> Column:
        return interleave_text(split(mention, r"\d"), split(surrogate, ""))

    def redrawn(self, identity: Column, seed: Column, attempt: int) -> Column:
        return _randomize_characters(
            concat(identity, lit("0" * (attempt // MAX_STRICT_ATTEMPTS))), seed, DIGITS
        )


class Email(EntityKind):
    """An email address. Addresses in the same domain share a surrogate domain, and the TLD is preserved."""

    name = "email"
    telltale = "@"
    pattern = rf"[{ALNUM}][{ALNUM}._%+-]{{0,63}}+@(?:[{ALNUM}-]{{1,63}}+\.){{1,8}}\p{{LC}}{{2,24}}"

    def propose(
        self, identity: Column, seed: Column, secret: Column, attempt: int
    ) -> Column:
        mailbox, host, tld = (
            regexp_extract(identity, r"(.*)(@.*)(\..*)", group) for group in (1, 2, 3)
        )
        padded = concat(mailbox, lit("0" * (attempt // 2)))
        return concat(
            _randomize_characters(padded, seed, CHARACTERS),
            _randomize_characters(host, keyed_hash(secret, host), CHARACTERS),
            tld,
        )


class Card(NumericEntity):
    """A payment card number. Surrogates keep the first digit (the network) and have a valid Luhn check digit."""

    name = "card"
    pattern = r"\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{4,5}"

    def propose(
        self, identity: Column, seed: Column, secret: Column, attempt: int
    ) -> Column:
        def luhn_term(digit: Column, index: Column) -> Column:
            weighted = digit.cast("int") * (2 - index % 2)
            return weighted - when(weighted > 9, 9).otherwise(0)

        def append_check_digit(payload: Column) -> Column:
            total = aggregate(
                transform(split(reverse(payload), ""), luhn_term),
                lit(0),
                lambda acc, x: acc + x,
            )
            return concat(payload, pmod(-total, lit(10)).cast("string"))

        middle_digits = substring(identity, lit(2), length(identity) - 2)
        return bind_once(
            concat(
                substring(identity, 1, 1), self.redrawn(middle_digits, seed, attempt)
            ),
            append_check_digit,
        )


class BankAccount(NumericEntity):
    """An IBAN. Surrogates keep the country code and bank code letters, and have valid check digits."""

    name = "iban"
    pattern = r"[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?"

    def identity(self, mention: Column) -> Column:
        return replace(mention, lit(" "))

    def propose(
        self, identity: Column, seed: Column, secret: Column, attempt: int
    ) -> Column:
        def update_mod97(remainder: Column, character: Column) -> Column:
            return (
                concat(remainder.cast("string"), conv(character, 36, 10)).cast("int")
                % 97
            )

        def build_iban(account: Column) -> Column:
            remainder = aggregate(
                split(concat(account, country, lit("00")), ""), lit(0), update_mod97
            )
            return concat(country, format_string("%02d", 98 - remainder), account)

        country = substring(identity, 1, 2)
        return bind_once(
            self.redrawn(substring(identity, lit(5), length(identity)), seed, attempt),
            build_iban,
        )

    def render(self, mention: Column, surrogate: Column) -> Column:
        return super().render(mention, _extract_digits(surrogate))


class SocialSecurityNumber(NumericEntity):
    name = "ssn"
    pattern = r"\d{3}-\d{2}-\d{4}"

    def propose(
        self, identity: Column, seed: Column, secret: Column, attempt: int
    ) -> Column:
        return overlay(
            self.redrawn(identity, seed, attempt),
            _pick_character("1234578", seed, lit(0)),
            1,
        )


class Phone(NumericEntity):
    """A phone number. North American numbers are normalized to a leading 1. Others keep two country code digits."""

    name = "phone"
    pattern = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:\)?[ .-]?\(?\d){7,14}"

    def identity(self, mention: Column) -> Column:
        digits = _extract_digits(mention)
        has_country_code = mention.startswith("+") | (length(digits) > 10)
        return when(has_country_code, digits).otherwise(concat(lit("1"), digits))

    def propose(
        self, identity: Column, seed: Column, secret: Column, attempt: int
    ) -> Column:
        # Neither the area code nor the exchange of a North American number begins with 0 or 1.
        randomized = self.redrawn(identity, seed, attempt)
        area_digit, exchange_digit = (
            _pick_character("23456789", seed, lit(index)) for index in (1, 4)
        )
        north_american = overlay(
            overlay(randomized, concat(lit("1"), area_digit), 1), exchange_digit, 5
        )
        international = overlay(randomized, substring(identity, 1, 2), 1)
        return when(identity.startswith("1"), north_american).otherwise(international)

    def render(self, mention: Column, surrogate: Column) -> Column:
        n_omitted_digits = length(self.identity(mention)) - length(
            _extract_digits(mention)
        )
        return super().render(
            mention, substring(surrogate, n_omitted_digits + 1, length(surrogate))
        )


class IPv4(EntityKind):
    """An IPv4 address. Early attempts preserve each octet's digit count. Falls back to IPv6 if IPv4 is exhausted."""

    name = "ipv4"
    pattern = r"(?<!\d\.)(?:(?:25[0-5]|2[0-4]\d|[01]?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|[01]?\d?\d)(?!\.\d)"

    def identity(self, mention: Column) -> Column:
        return regexp_replace(mention, r"\b0+(?=\d)", "")

    def propose(
        self, identity: Column, seed: Column, secret: Column, attempt: int
    ) -> Column:
        if attempt >= MAX_STRICT_ATTEMPTS:
            return concat(
                lit("2001:db8"),
                _randomize_characters(lit(":0000" * 6), seed, HEX_DIGITS),
            )
        range_starts, range_sizes = (
            ([1, 10, 100], [9, 90, 124]) if attempt < 3 else ([1] * 3, [223] * 3)
        )

        def randomize_octet(octet: Column, index: Column) -> Column:
            range_index = length(octet) - 1
            return (
                lit(range_starts)[range_index]
                + pmod(xxhash64(seed, index), lit(range_sizes)[range_index])
            ).cast("string")

        return array_join(transform(split(identity, r"\."), randomize_octet), ".")


class IPv6(EntityKind):
    name = "ipv6"
    telltale = r":\p{XDigit}"
    pattern = r"\p{XDigit}{4}(?:(?::\p{XDigit}{1,4}+){7}|(?::\p{XDigit}{1,4}+){0,5}:(?::\p{XDigit}{1,4}+){1,6})"

    def propose(
        self, identity: Column, seed: Column, secret: Column, attempt: int
    ) -> Column:
        return _randomize_characters(
            identity if attempt < MAX_STRICT_ATTEMPTS else lit(":".join(["0000"] * 8)),
            seed,
            HEX_DIGITS,
        )


class StreetAddress(EntityKind):
    """A house number and street. Addresses on the same street share a surrogate street with the same suffix."""

    name = "address"
    pattern = (
        rf"[1-9]\d{{0,4}}+ (?:{NAME_WORD_PATTERN} ){{1,3}}(?:{'|'.join(STREET_TYPES)})"
    )

    def propose(
        self, identity: Column, seed: Column, secret: Column, attempt: int
    ) -> Column:
        trailing_digits, street, street_type = (
            regexp_extract(identity, r"\d(\d*)(.*)( .*)", group) for group in (1, 2, 3)
        )
        padded = concat(trailing_digits, lit("0" * (attempt // 4)))
        house_number = concat(
            _pick_character("123456789", seed, lit(-1)),
            _randomize_characters(padded, seed, DIGITS),
        )
        return concat(
            house_number,
            _randomize_characters(street, keyed_hash(secret, street), CHARACTERS),
            street_type,
        )


class Name(EntityKind):
    """One word of a person's name. Surrogates preserve the vowel/consonant pattern to stay pronounceable."""

    name = "name"
    pattern = r"\p{Lu}[\p{LC}'’]+"

    def propose(
        self, identity: Column, seed: Column, secret: Column, attempt: int
    ) -> Column:
        stem_suffix_pattern = f"^(.{{2,}}?)({'|'.join(GENDER_ENDINGS)})?$"
        stem, suffix = (
            regexp_extract(identity, stem_suffix_pattern, group) for group in (1, 2)
        )
        padded = concat(repeat(substring(stem, 1, 2), attempt // 2), stem)
        return concat(_randomize_characters(padded, seed, CHARACTERS), suffix)


NAME = Name()
REGEX_KINDS = (
    Email(),
    BankAccount(),
    Card(),
    SocialSecurityNumber(),
    Phone(),
    IPv4(),
    IPv6(),
    StreetAddress(),
)
ENTITY_KINDS = (*REGEX_KINDS, NAME)


def keyed_hash(secret: Column, *parts: Column) -> Column:
    """Return a SHA-256 digest of `parts` that cannot be computed without `secret`."""
    return sha2(concat(secret, sha2(concat_ws("\n", secret, *parts), 256)), 256)


def interleave_text(separators: Column, values: Column) -> Column:
    """Interleave two string arrays into one string, starting with the first separator."""
    return array_join(
        zip_with(
            separators, values, lambda separator, value: concat_ws("", separator, value)
        ),
        "",
    )


def _extract_digits(mention: Column) -> Column:
    return regexp_replace(mention, r"\D", "")


def _pick_character(choices: str, seed: Column, index: Column) -> Column:
    return substring(
        lit(choices),
        pmod(xxhash64(seed, index), lit(len(choices))).cast("int") + 1,
        lit(1),
    )


def _randomize_characters(text: Column, seed: Column, alphabets: Alphabets) -> Column:
    def replace_character(character: Column, index: Column) -> Column:
        candidates = (
            when(character.rlike(char_class), _pick_character(choices, seed, index))
            for char_class, choices in alphabets
        )
        return coalesce(*candidates, character)

    return array_join(transform(split(text, ""), replace_character), "")
