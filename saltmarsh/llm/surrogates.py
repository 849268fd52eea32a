"""Replace personal data by surrogates of the same type and format.

Each entity found (e-mail and network addresses, phone, card and bank account numbers, credentials, and
names behind a form of address or led by a known given name) is replaced by another value of its kind under a secret key. A surrogate is made by
a keyed permutation: characters are enciphered position by position within their class (digits to
digits, lower-case consonants to lower-case consonants, Cyrillic to Cyrillic, names of women to names
of women), in a Feistel network. So one entity has one surrogate in the whole corpus, which keeps
mentions of it together, and two entities never share one. A surrogate is checked before use: while it
breaks the format (another checksum, a reserved address, a kept part that changed) the permutation is
applied again, which keeps both properties. No surrogate equals its original.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import free_name

ROUNDS = 6

# Characters that may replace one another.
_CLASSES = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
            "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
            "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ"]
# Letters of other scripts, from the first to the last: Hebrew, Arabic, Devanagari, Thai, Georgian, Hiragana,
# Katakana, Chinese characters, Hangul.
_SCRIPTS = ["את", "ابي", "अह", "กฮ", "აჰ", "あん", "アン", "一龥", "가힣"]
_CLASSES += ["".join(c for c in map(chr, range(ord(s[0]), ord(s[-1]) + 1)) if c.isalpha()) for s in _SCRIPTS]
_HEX = re.compile(r"(?=\D*\d)(?=\d*[a-f])[0-9a-f]{12,}")
_CLASS_OF = {c: (n, i) for n, chars in enumerate(_CLASSES) for i, c in enumerate(chars)}

# Given names by script and gender; each stands in one list only. Names that are common words too are left out.
GIVEN_NAMES = {
    ("latin", "f"): """
        Anna Maria Laura Sophie Emma Julia Clara Elena Marie Alice Helen Nora Ida Lucy Rosa Eva
        Abigail Agnes Amanda Amelia Amy Angela Ann Anne Ashley Barbara Betty Brenda Carol Caroline Catherine Cheryl
        Christina Christine Cynthia Deborah Diana Donna Dorothy Elizabeth Ella Emily Evelyn Hannah Heather Isabella
        Jacqueline Janet Jennifer Jessica Joan Joyce Judith Judy Karen Kate Katherine Kathleen Kelly Kimberly Linda
        Lisa Margaret Martha Mary Megan Melissa Michelle Nancy Nicole Olivia Pamela Patricia Rachel Rebecca Ruth
        Samantha Sandra Sarah Sharon Stephanie Susan Teresa Theresa Virginia Zoe
        Anja Anke Annette Antje Astrid Birgit Brigitte Claudia Cornelia Elke Erika Franziska Frieda Gabriele Gerda
        Gisela Greta Hanna Heidi Heike Helga Hildegard Ilse Ingrid Jana Johanna Jutta Karin Katharina Katja Katrin
        Kerstin Lena Leonie Lieselotte Manuela Mia Monika Petra Renate Sabine Sabrina Silke Stefanie Susanne Svenja
        Tanja Ulrike Ursula Ute Waltraud
        Adèle Amélie Anaïs Aurélie Brigitta Camille Cécile Céline Chantal Chloé Corinne Delphine Élise Élodie Émilie
        Françoise Geneviève Hélène Inès Isabelle Jeanne Josette Juliette Léa Louise Lucie Madeleine Manon Margaux
        Martine Mathilde Monique Nathalie Océane Pauline Sandrine Simone Solène Suzanne Sylvie Valérie Véronique
        Adriana Alejandra Alicia Ana Andrea Ángela Beatriz Carla Carmen Carolina Catalina Concepción Cristina
        Daniela Dolores Esther Fernanda Francisca Gabriela Inés Isabel Josefa Juana Lucía Luisa Marina Marta María
        Mónica Natalia Paula Pilar Raquel Rocío Silvia Sofía Sonia Susana Valentina Verónica Ximena Yolanda""".split(),
    ("latin", "m"): """
        Paul Peter Thomas Martin David Daniel Marco Simon Felix Oscar Hugo Louis Jack Adam Leon Karl
        Aaron Alan Albert Alexander Andrew Anthony Arthur Benjamin Brandon Brian Bruce Carl Charles Christopher
        Dennis Donald Douglas Dylan Edward Eric Ethan Eugene Frank Gary George Gerald Gregory Harold Harry Henry
        Jacob James Jason Jeffrey Jeremy Jerry Joe John Jonathan Joseph Joshua Justin Keith Kenneth Kevin Larry
        Lawrence Matthew Michael Nathan Nicholas Noah Patrick Philip Ralph Raymond Richard Robert Roger Ronald Roy
        Russell Ryan Samuel Scott Sean Stephen Steven Timothy Tyler Vincent Walter Wayne William Zachary
        Andreas Anton Bernd Björn Christoph Dieter Dirk Ernst Florian Franz Friedrich Fritz Georg Gerhard Günter
        Günther Hans Harald Heinrich Heinz Helmut Herbert Hermann Holger Horst Jan Jens Joachim Johannes Jonas
        Jörg Jürgen Kai Klaus Konrad Kurt Lars Lukas Manfred Markus Matthias Max Maximilian Moritz Niklas Norbert
        Olaf Otto Rainer Ralf Rolf Rudolf Rüdiger Sebastian Stefan Sven Tobias Torsten Udo Ulrich Uwe Werner
        Wilhelm Wolfgang
        Alain André Antoine Arnaud Baptiste Benoît Bernard Bruno Clément Damien Didier Émile Étienne Fabien Fabrice
        François Frédéric Gérard Gilles Grégoire Guillaume Guy Henri Jacques Jean Jérôme Jules Julien Laurent
        Léon Lucas Luc Marcel Mathieu Maurice Maxime Michel Nicolas Olivier Pascal Philippe Pierre Quentin Rémi
        René Romain Sébastien Stéphane Théo Thierry Thibault Tristan Xavier Yves
        Alberto Alejandro Alfonso Álvaro Andrés Antonio Arturo Carlos César Cristóbal Diego Eduardo Emilio Enrique
        Ernesto Esteban Federico Felipe Fernando Francisco Gabriel Gonzalo Guillermo Gustavo Héctor Ignacio Jaime
        Javier Joaquín Jorge José Juan Julio Luis Manuel Marcos Mario Mateo Miguel Pablo Pedro Rafael Ramón Raúl
        Ricardo Roberto Rodrigo Salvador Sergio Tomás Vicente Víctor""".split(),
    ("cyrillic", "f"): "Анна Мария Елена Ольга Ирина Вера Нина Татьяна".split(),
    ("cyrillic", "m"): "Иван Пётр Павел Сергей Андрей Олег Борис Юрий".split(),
}
# Forms of address and the gender they tell.
TITLES = {"Mr": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Herr": "m", "Frau": "f", "Monsieur": "m", "Madame": "f",
          "Mme": "f", "Señor": "m", "Señora": "f", "Господин": "m", "Госпожа": "f", "Dr": "", "Prof": ""}
# Mail providers and domains reserved for examples; they tell nothing about a person.
PUBLIC_DOMAINS = {"gmail.com", "outlook.com", "hotmail.com", "yahoo.com", "icloud.com", "gmx.de", "web.de",
                  "example.com", "example.org", "example.net"}


def _stream(key: bytes, label: str, n: int, half: list[int], count: int) -> list[int]:
    out, block = b"", 0
    while len(out) < 4 * count:
        seed = repr((label, n, block, half)).encode()
        out += hashlib.blake2b(seed, key=key[:64]).digest()
        block += 1
    return [int.from_bytes(out[4 * i:4 * i + 4], "little") for i in range(count)]


def _turn(key: bytes, label: str, digits: list[int], radices: list[int], forward: bool) -> list[int]:
    """One pass of the keyed permutation over mixed-radix digits, or of its inverse."""
    middle = (len(digits) + 1) // 2
    halves, sizes = [digits[:middle], digits[middle:]], [radices[:middle], radices[middle:]]
    for n in range(ROUNDS) if forward else reversed(range(ROUNDS)):
        side = n % 2
        shifts = _stream(key, label, n, halves[1 - side], len(halves[side]))
        sign = 1 if forward else -1
        halves[side] = [(d + sign * s) % r for d, s, r in zip(halves[side], shifts, sizes[side])]
    return halves[0] + halves[1]


def permute(key: bytes, label: str, digits: list[int], radices: list[int]) -> list[int]:
    """A keyed permutation without fixed points: undo the cipher, step one value on, apply it again."""
    plain = _turn(key, label, digits, radices, forward=False)
    for i, radix in enumerate(radices):  # add one with carry, so the step reaches every value
        plain[i] = (plain[i] + 1) % radix
        if plain[i]:
            break
    return _turn(key, label, plain, radices, forward=True)


def _characters(key: bytes, label: str, value: str, free: range, fixed: range = range(0)) -> str:
    """Permute the characters of ``value`` at the positions ``free`` but not ``fixed``, each within its class.

    Hexadecimal strings stay hexadecimal.
    """
    at = [i for i in free if value[i] in _CLASS_OF and i not in fixed]
    if not at:
        return value
    if _HEX.fullmatch(value, free.start, free.stop):
        spots = [("0123456789abcdef", int(value[i], 16)) for i in at]
    else:
        spots = [(_CLASSES[c], n) for c, n in (_CLASS_OF[value[i]] for i in at)]
    shape = f"{label}:{''.join(chars[0] for chars, _ in spots)}:{len(spots[0][0])}"
    moved = permute(key, shape, [n for _, n in spots], [len(chars) for chars, _ in spots])
    out = list(value)
    for i, (chars, _), m in zip(at, spots, moved):
        out[i] = chars[m]
    return "".join(out)


def _luhn(value: str) -> int:
    digits = [int(c) for c in value if c.isdigit()][::-1]
    return sum(digits[::2] + [d * 2 - 9 * (d > 4) for d in digits[1::2]]) % 10


def _email_kept(value: str) -> str:
    domain = value.rsplit("@", 1)[1]
    public = ".".join(domain.split(".")[-2:])
    return public if public.lower() in PUBLIC_DOMAINS else domain[domain.rindex("."):]


def _special_address(value: str) -> tuple:
    a, b, *_ = map(int, value.split("."))
    return (a in (0, 10, 127) or a > 223 or (a, b) in ((169, 254), (192, 168)) or (a == 172 and 16 <= b < 32),)


@dataclass(frozen=True)
class Kind:
    """A type of entity: how it looks, what of it stays, and what a surrogate must share with it."""

    name: str
    pattern: str
    kept: Callable[[str], tuple[int, int]] = lambda v: (0, 0)  # characters kept at the start and the end
    invariant: Callable[[str], object] = lambda v: None
    valid: Callable[[str], bool] = lambda v: True


# Country codes; numbers of most countries don't begin with 0 behind them.
_COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
_GAP = r"(?:[ \xa0 ./-]| ?\(|\)[ \xa0 -]?| [/-] )?"
# Digits behind the country code. A known number keeps digits that follow the phone number out of it.
_LENGTHS = {"[17]": "10", "3[134]|4[18]|351": "9", "4[57]": "8", "44": "9,10", "49": "6,11",
            r"(?![17])" + _COUNTRY: "7,12"}
_ABROAD = "|".join(rf"(?:{code})\)?(?:[ \xa0]?\(0\))?(?:(?<=39)|(?!{_GAP}0))(?:{_GAP}\d){{{digits}}}(?!\d)"
                   for code, digits in _LENGTHS.items())
_CUES = "|".join(f"(?<={word}{sign})" for word in (
    "tel", "phone", "telefon", "telefono", "teléfono", "téléphone", "fax", "mobile", "mobil", "móvil", "handy",
    "portable", "cell", "call", "whatsapp", "sms", "telefonnummer", "phone number") for sign in (" ", ":", ": ", r"\. ", r"\.: "))
_PHONES = [
    # With a country code, but no plain decimal number such as a latitude, and no long number with leading zeros.
    rf"(?<![\w+])(?:\+(?!\d+\.\d{{1,8}}(?![\d.]))|00(?!\d{{14}}))(?:{_ABROAD})",
    # North American, 3-3-4.
    r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]?\d{4}(?!\d)",
    # With the 0 of calls within a country: in pairs, in one piece, or as area code and number. ISBNs look alike.
    r"(?<![\w+])(?<!\d[.,-])(?<!ISBN )(?<!ISBN: )(?<!ISBN-10 )(?<!ISBN-10: )"
    r"(?:0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d{8})|01[5-7]\d{8,9}"
    r"|\(?0[1-9]\d{1,3}(?:\) ?| ?/ ?|[ -])\d(?:[ -]?\d){5,7})(?!\d)",
    # Spanish, 3-2-2-2 or 3-3-3; round numbers are amounts.
    r"(?<![\w+])(?<!\d[ .,-])[6-9]\d\d(?:(?:[ -]\d\d){3}|(?:[ -]\d{3}){2}(?<!000))(?![ .,-]?\d| ?[€$£%])",
    # Any other number behind a word that announces it.
    rf"(?<![\w+])(?=[\d(])(?i:{_CUES})\(?\d(?:{_GAP}\d){{6,12}}(?!\d)",
]
# What tells no numbers apart: the country code, and the 0 that is dialled instead of it.
_PHONE_START = re.compile(rf"(?:(?:\+|00){_COUNTRY}\)?(?:[ \xa0]?\(0\))?|\(?0)?")


def _phone_kept(value: str) -> tuple[int, int]:
    return _PHONE_START.match(value).end(), 0


def _unassigned(value: str) -> range:
    """Where a number of ten digits has the exchange 555, which is kept free for examples."""
    at = [i for i in range(_phone_kept(value)[0], len(value)) if value[i].isdigit()]
    free = len(at) == 10 and "".join(value[i] for i in at[3:6]) == "555"
    return range(at[3], at[5] + 1) if free else range(0)


def _phone_invariant(value: str) -> object:
    return re.sub(r"\D", "", value[_phone_kept(value)[0]:])[:1] in "01", bool(_unassigned(value))


# Countries by the length of their bank account numbers (IBAN).
_ACCOUNTS = {15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
             22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
             25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
             29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
_ACCOUNT = "|".join(rf"(?:{'|'.join(countries.split())})\d\d(?:[ \xa0-]?[A-Z0-9]){{{length - 4}}}"
                    for length, countries in _ACCOUNTS.items())


def _account_remainder(value: str) -> int:
    plain = re.sub(r"[\W_]", "", value)
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def _account_checks(value: str) -> bool:
    return _account_remainder(value) == 1 and "02" <= value[2:4] <= "98"


def _personal_ipv6(value: str) -> bool:
    """Whether this is an address of a host, and no time, slice or scope operator."""
    try:
        groups = ipaddress.IPv6Address(value).exploded.split(":")
    except ValueError:
        return False
    return re.match("[23]|f[cd]|fe[89ab]", groups[0]) is not None and any(int(g, 16) for g in groups[1:])


def _second_series(value: str) -> bool:
    digits = re.sub(r"\D", "", value)
    return len(digits) == 16 and "2221" <= digits[:4] <= "2720"


def _card_valid(value: str) -> bool:
    # Numbers from 2 on are dates and counters as well, so these must have the right check digit.
    return 13 <= sum(c.isdigit() for c in value) <= 19 and (value[0] != "2" or _second_series(value) and not _luhn(value))


KINDS = [
    Kind("email", r"[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", lambda v: (0, len(_email_kept(v))), _email_kept),
    Kind("credential", r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b", lambda v: (4, 0)),
    Kind("secret", r"(?i:\b(?:password|passwd|pwd|secret|token|api[_-]?key)\b[\"']?\s*[:=]\s*[\"']?)"
                   r"(?=[^\s\"']*\d)[^\s\"',;]{6,}",
         lambda v: (re.match(r"(?i)[a-z_-]+[\"']?\s*[:=]\s*[\"']?", v).end(), 0)),
    Kind("address", r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)", invariant=_special_address,
         valid=lambda v: all(int(x) < 256 for x in v.split("."))),
    Kind("ipv6", r"(?<![\w:.])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,8}(?:(?<=::)|(?<!:))(?!\w|:[\w:]|\.\d)",
         valid=_personal_ipv6),
    Kind("iban", rf"(?<!\w)(?:{_ACCOUNT})(?!\w)", lambda v: (2, 0), _account_checks,
         valid=lambda v: 2 * sum(c.isdigit() for c in v) > sum(c.isalnum() for c in v)),
    Kind("phone", "|".join(_PHONES), _phone_kept, _phone_invariant),
    Kind("card", r"(?<![\w.-])(?:(?:[3-6]\d{3}|2[2-7]\d\d)(?:[ -]?\d{4}){2}[ -]?\d{1,7}|3[47]\d\d[ -]\d{6}[ -]\d{5})(?![\w-])",
         lambda v: (1, 0), lambda v: (_luhn(v), _second_series(v)), valid=_card_valid),
    Kind("identity", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
]
_WITH_DIGITS = re.compile("|".join(f"(?P<{k.name}>{k.pattern})" for k in KINDS))
_BY_NAME = {k.name: k for k in KINDS}
_NAME_PART = r"(?:[OD]['’])?[^\W\d_a-zà-ÿа-я][^\W\d_]+"
_PARTICLES = r"(?:(?:van|von|vom|zu|zur|der|den|de|del|della|di|da|du|la|las|los|le|el|y|bin|al)\s)*"
_NAMES = re.compile(rf"\b(?:(?:{'|'.join(TITLES)})\b\.?\s+)+{_PARTICLES}({_NAME_PART}(?:[ -]{_NAME_PART}){{0,2}})")
# A capitalized word, and what may be the surname behind it; the words of the second part can start a name too.
_CAPITAL = "[A-ZÀ-ÖØ-ÞŁŚŠŽČА-ЯЁ]"
_FULL_NAMES = re.compile(rf"({_CAPITAL}(?<!\w.)[^\W\d_]+)(?:-{_CAPITAL}[^\W\d_]+)?"
                         rf"(?=\s(?:{_CAPITAL}\.?\s)*{_PARTICLES}((?:[OD]['’])?{_CAPITAL}[^\W\d_]+(?:[ -]{_CAPITAL}[^\W\d_]+)?))")
# Capitalized words behind a given name that are no surnames.
_NO_SURNAMES = set("""
    The And Or But Is Was Has Had Will Of In On At To For From With By As He She It They We You This That When Who
    Street Road Avenue Square Lane Airport University Institute College School Church Hospital Bridge Station Park
    River County Island Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February March April May June
    July August September October November December
    Und Oder Aber Ist War Hat Der Die Das Den Dem Ein Eine Er Sie Es Wir Ich Im Am Mit Von Für Bei Als Wenn Straße Platz
    Universität Institut Schule Kirche Montag Dienstag Mittwoch Donnerstag Freitag Samstag Sonntag
    Et Ou Mais Est Le La Les Un Une Il Elle Ils Elles Nous Vous Je Dans Avec Pour Sur Rue Place Université Lycée
    El Los Las Una Pero Fue En Con Por Para Calle Plaza Universidad""".split())
_GIVEN = {n: group for group, names in GIVEN_NAMES.items() for n in names}
# What an entity holds or begins with.
_SIGNS = re.compile(r"[0-9@]|A[KS]IA|:[:A-Fa-f]|(?i:pass(?:wor|w)d|pwd|secret|token|api[_-]?key)[\"']?\s*[:=]")
_REACH = 40  # how far a digit or @ may lie from the ends of the words of an entity


def _address(key: bytes, value: str) -> str:
    return ".".join(map(str, permute(key, "address", [int(x) for x in value.split(".")], [256] * 4)))


def _ipv6(key: bytes, value: str) -> str:
    """The network's first group and all zeros stay, so every way to write an address gives the same one."""
    groups = [m for m in re.finditer("[0-9A-Fa-f]+", value) if int(m[0], 16)][1:]
    width = 4 if re.search(r"\b0[0-9A-Fa-f]{3}\b", value) else 1
    # Groups from 1 to 65,535 as two digits each, since a single digit would only be shifted.
    moved = permute(key, "ipv6", [d for m in groups for d in divmod(int(m[0], 16) - 1, 255)], [257, 255] * len(groups))
    for match, high, low in reversed(list(zip(groups, moved[::2], moved[1::2]))):
        digits = f"{high * 255 + low + 1:0{width}x}"
        value = value[:match.start()] + (digits.upper() if re.search("[A-F]", value) else digits) + value[match.end():]
    return value


def _iban(key: bytes, value: str) -> str:
    """Another account of the country; the check digits are right if they were before."""
    out = _characters(key, "iban", value, range(4, len(value)))
    if _account_checks(value):
        return f"{out[:2]}{98 - _account_remainder(out[:2] + '00' + out[4:]):02}{out[4:]}"
    while _account_checks(out):
        out = _characters(key, "iban", out, range(4, len(out)))
    return out


_CIPHERS = {"address": _address, "ipv6": _ipv6, "iban": _iban}


def surrogate(key: bytes, kind: str, value: str) -> str:
    """The replacement of an entity; the same for the same key, kind and value, whatever the document."""
    rule = _BY_NAME[kind]
    start, end = rule.kept(value)
    shape, out = rule.invariant(value), value
    fixed = _unassigned(value) if kind == "phone" else range(0)
    while True:
        free = range(start, len(out) - end)
        out = _CIPHERS[kind](key, out) if kind in _CIPHERS else _characters(key, kind, out, free, fixed)
        if rule.kept(out) == (start, end) and rule.invariant(out) == shape:
            return out


def name_surrogate(key: bytes, part: str) -> str:
    """A given name becomes another one of its script and gender; any other name is enciphered by letter."""
    if part in _GIVEN:  # the next one in an order that only the key tells
        order = sorted(GIVEN_NAMES[_GIVEN[part]], key=lambda n: hashlib.blake2b(n.encode(), key=key[:64]).digest())
        return order[order.index(part) - 1]
    if part.isupper() and part.capitalize() in _GIVEN:
        return name_surrogate(key, part.capitalize()).upper()
    out = part
    while True:
        out = _characters(key, "name", out, range(len(out)))
        if out not in _GIVEN:
            return out


def _near_signs(text: str) -> Iterator[tuple[int, int]]:
    """The parts of a text, from space to space, that lie around digits, @ and key prefixes; no entity but names occurs elsewhere."""
    start, last = 0, None
    for match in _SIGNS.finditer(text):
        at = match.start()
        if last is None or at > last + 2 * _REACH:
            if last is not None:
                end = text.find(" ", last + _REACH)
                yield start, len(text) if end < 0 else end
                start = max(end, 0)
                if end < 0:
                    return
            start = max(text.rfind(" ", start, max(at - _REACH, start)), start)
        last = at
    if last is not None:
        end = text.find(" ", last + _REACH)
        yield start, len(text) if end < 0 else end


def _name_parts(text: str) -> set[str]:
    """Given names and surnames of the persons that a text names by a form of address or in full."""
    titled = _NAMES.finditer(text) if any(t in text for t in TITLES) else ()
    parts = {p for m in titled for p in re.split("[ -]", m[1])}
    for match in _FULL_NAMES.finditer(text):
        if match[1] in _GIVEN or match[1].isupper() and match[1].capitalize() in _GIVEN:
            surnames = re.split("[ -]", match[2])
            if surnames[0].capitalize() not in _NO_SURNAMES:
                parts.update(match[0].split("-"), (s for s in surnames if s.capitalize() not in _NO_SURNAMES))
    return parts


def replace_entities(key: bytes, text: str) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with surrogates, and ``(kind, start, end)`` of each entity in the original text."""
    found: list[tuple[int, int, str, str]] = []
    for start, end in _near_signs(text):
        for match in _WITH_DIGITS.finditer(text, start, end):
            if _BY_NAME[match.lastgroup].valid(match[0]):
                found.append((match.start(), match.end(), match.lastgroup, surrogate(key, match.lastgroup, match[0])))
    parts = _name_parts(text)
    if parts:  # later mentions of a part of the name are the same person
        for match in re.finditer(rf"\b(?:{'|'.join(sorted(map(re.escape, parts), key=len, reverse=True))})\b", text):
            new = name_surrogate(key, match[0])
            if new != match[0] and not any(a < match.end() and match.start() < b for a, b, _, _ in found):
                found.append((match.start(), match.end(), "name", new))
    out, at = [], 0
    for start, end, _, new in sorted(found):
        out += text[at:start], new
        at = end
    return "".join([*out, text[at:]]) if found else text, [(k, a, b) for a, b, k, _ in sorted(found)]


def pseudonymize(df: DataFrame, key: str, text_col: str = "text", found_col: str = "entities") -> DataFrame:
    """Replace the entities in every whole text, and list them in ``found_col``.

    ``found_col`` holds kind, start and end (in characters of the original text) of each one. A NULL text
    stays NULL and has none; a text without entities stays as it is. An existing ``found_col`` is
    replaced; all other columns and rows stay. Whoever holds the key can tell which surrogate belongs to
    a known entity, so it has to be kept apart from the data.
    """
    secret = key.encode()

    @F.arrow_udf("struct<text: string, entities: array<struct<kind: string, start: int, end: int>>>")
    def replaced(texts: pa.Array) -> pa.Array:
        rows = [(None, []) if t is None else replace_entities(secret, t) for t in texts.to_pylist()]
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()),
             pa.array([[dict(zip(("kind", "start", "end"), e)) for e in r[1]] for r in rows], spans)],
            ["text", "entities"])

    kept = [c for c in df.columns if c not in (text_col, found_col)]
    both = free_name(df, "_replaced")
    new = df.withColumn(both, replaced(F.col(text_col)))
    return new.select(*kept, F.col(both)["text"].alias(text_col), F.col(both)["entities"].alias(found_col))
