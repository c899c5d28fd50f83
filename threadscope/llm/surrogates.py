"""Replacement of personal data by keyed surrogates of the same kind and form.

Electronic addresses, telephone, card, account and social security numbers, network addresses, secrets
and titled personal names are found by patterns; the names that a text gives with a title are then found
in all of that text, also where they stand alone. Each entity is replaced by a keyed permutation of its
own characters' alphabets: digits become digits and letters become letters of the same case,
script and sound (vowel or consonant), everything else stays. Because each alphabet is
permuted, two different entities of one form can never meet in one surrogate, and the same
entity gets the same surrogate wherever it occurs, so no table of entities has to be
gathered and no document has to be shuffled. Listed given names are exchanged within the list
of their gender.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadscope.llm.quality import let

#: Words before a personal name in English, French, German and Spanish; a lone M needs its full stop.
TITLES = ("Mr|Mrs|Ms|Miss|Mx|Sir|Lord|Lady|Dame|Dr|Prof|Doctor|Professor|Herrn?|Frau|Fräulein|Doktor|Professorin|Monsieur|Madame|"
          "Mademoiselle|Mme|Mlle|M(?=\\.)|Docteur|Professeur|Maître|Señora|Señorita|Señor|Sra|Srta|Sr|Doña|Don|Dra|Doctora|Profesora?|"
          "monsieur|madame|mademoiselle|docteur|señora|señorita|señor|doña|don|doctora")
PARTICLES = "von|van|vom|zu|zum|zur|der|den|de|du|des|del|della|di|da|la|las|los|le|y"
#: A capitalised word with its further parts, as in Jean-Luc or O'Brien.
NAME_WORD = r"\p{Lu}(?:[\p{L}\p{M}]++|(?=['’]\p{Lu}))(?:['’-]\p{Lu}[\p{L}\p{M}]++)*+"
TITLED = (rf"(?<![\p{{L}}\d])(?:(?:{TITLES})\.? ){{1,3}}(?:\p{{Lu}}\.[ -]?){{0,4}}(?:(?:{PARTICLES}) ){{0,3}}{NAME_WORD}"
          rf"(?: (?:\p{{Lu}}\. ){{0,3}}(?:(?:{PARTICLES}) ){{0,3}}{NAME_WORD}){{0,2}}")
MALE_NAMES = ("Adam", "Adrian", "Alberto", "Alexander", "Andreas", "Andrew", "Anthony", "Anton", "Antonio", "Benjamin", "Bernard", "Brian",
              "Carlos", "Charles", "Christian", "Christopher", "Claude", "Daniel", "David", "Diego", "Dieter", "Edward", "Enrique", "Erik",
              "Felix", "Fernando", "Francisco", "Frank", "Friedrich", "George", "Hans", "Heinrich", "Henri", "Hugo", "Jakob", "James",
              "Javier", "Jean", "John", "Joseph", "Juan", "Karl", "Kevin", "Klaus", "Louis", "Lukas", "Manuel", "Marcel", "Mark", "Martin",
              "Matthew", "Michael", "Miguel", "Nicolas", "Oscar", "Pablo", "Patrick", "Paul", "Pedro", "Peter", "Philippe", "Pierre",
              "Richard", "Robert", "Simon", "Stefan", "Steven", "Thomas", "Tobias", "William", "Wolfgang")
FEMALE_NAMES = ("Alice", "Amanda", "Ana", "Angela", "Anna", "Barbara", "Beatriz", "Brigitte", "Camille", "Carla", "Carmen", "Caroline",
                "Catherine", "Charlotte", "Christine", "Clara", "Claudia", "Deborah", "Diana", "Dolores", "Dorothy", "Elena", "Elizabeth",
                "Emily", "Emma", "Eva", "Florence", "Hannah", "Heike", "Helen", "Helena", "Ines", "Ingrid", "Isabel", "Jane", "Jennifer",
                "Jessica", "Julia", "Karen", "Katharina", "Laura", "Lena", "Linda", "Lisa", "Lucia", "Margaret", "Maria", "Marie", "Marta",
                "Mary", "Monika", "Nathalie", "Nina", "Olivia", "Patricia", "Petra", "Pilar", "Rachel", "Renate", "Rosa", "Ruth", "Sabine",
                "Sandra", "Sara", "Sofia", "Sophie", "Susan", "Teresa", "Ursula", "Victoria", "Zelda")

NORTH_AMERICAN = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]\d{3}[ .-]?\d{4}"
#: The same without the numbers of other countries that happen to be grouped alike.
NORTH_AMERICAN_ONLY = r"^(?:\+1[ .-]?)?\(?(?:[1-9]\d\d|\d{3}(?=\D{1,2}555))\)?[ .-]\d{3}[ .-]?\d{4}$"
#: What stays of other telephone numbers: country code, leading zero and the digit that tells the kind of line.
DIALLED_FIRST = (r"^(?:(?:\+|00)(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}))?0?\d")

#: How secret keys of well-known services begin.
TOKEN_STARTS = "[spr]k_(?:live|test)_|gh[opsu]_|github_pat_|glpat-|xox[abprs]-|AKIA|AIza|eyJ"

#: kind and pattern, in the order in which they are tried at each place of a text. Each starts
#: with a cheap test of the place, as most places of a text start no entity.
PATTERNS = {
    "email": r"(?<![\p{L}\p{M}\d._%+-])[\p{L}\p{M}\d._%+-]++@[\p{L}\d-]{1,63}(?:\.[\p{L}\d-]{1,63}){1,6}",
    "token": rf"(?<!\w)(?:{TOKEN_STARTS})[0-9A-Za-z_-]{{12,}}+",
    "secret": r"(?<!\w)(?=[0-9A-Fa-f]{32})(?=[0-9]{0,31}[A-Fa-f])(?=[A-Fa-f]{0,31}[0-9])[0-9A-Fa-f]{32,}+(?!\w)",
    "address6": (r"(?<![\w:.])(?=[0-9A-Fa-f:]{0,39}\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|"
                 r"(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)(?![\w:])"),
    "account": r"(?<!\w)(?=[A-Z]{2}\d)[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?!\w)",
    "number": r"(?=\d)(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "address": r"(?=\d)(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "card": r"(?=\d)(?<![\w-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-])",
    "phone": r"(?=[\d(+])(?<!\w)(?:" + "|".join((
        NORTH_AMERICAN,
        # with a country code: as many digits as the country's numbers have, or any number of them
        r"(?:\+|00)(?:3[34](?:[ .-]?\(0\))?(?:[ ./()-]{0,2}\d){9}|(?:1|44)(?:[ .-]?\(0\))?(?:[ ./()-]{0,2}\d){10})",
        r"(?:\+[1-9]|00[1-9]\d{0,2}[ ./-]\d)(?:[ ./()-]{0,3}\d){7,13}",
        # with the leading zero of French, German and British numbers
        r"0[1-9](?:[ .-]?\d{2}){4}", r"\(?0[1-9]\d(?:[ /)-]{0,3}\d){5,9}",
        # Spanish numbers, in groups
        r"[6-9]\d{2}[ -]\d{3}[ -]\d{3}", r"[6-9]\d{2}(?:[ -]\d{2}){3}", r"[89]\d[ -]\d{3}[ -]\d{2}[ -]\d{2}")) + r")(?!\w)",
    "name": TITLED,
}

#: Set around entities while a text is taken apart; Unicode reserves it for use inside programs.
MARK = "\ufdd0"

#: Alphabets within which a character is exchanged.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
             "àáâäèéêëìíîïòóôöùúûü", "ÀÁÂÄÈÉÊËÌÍÎÏÒÓÔÖÙÚÛÜ", "çñß",
             "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЫЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ")
HEX = ("0123456789abcdef", "0123456789ABCDEF")
ROUNDS = 4
#: How many listed names have the same form at most, and so can follow each other in a permutation.
MOST_ALIKE = max(Counter(tuple(next(i for i, letters in enumerate(ALPHABETS) if c in letters) for c in name)
                         for name in MALE_NAMES + FEMALE_NAMES).values())


def _shifted(text: Column, by: Column, key: str, alphabets) -> Column:
    """``text`` with each character moved within its alphabet by a number drawn from
    ``key``, ``by`` and its place: a permutation of texts of one form for every ``by``."""
    def moved(c: Column, i: Column) -> Column:
        # sixteen places share one digest, four hexadecimal digits each
        digest = F.sha2(F.concat_ws("|", F.lit(key), by, F.floor(i / 16).cast("string")), 256)
        draw = F.conv(F.substr(digest, (i % 16) * 4 + 1, F.lit(4)), 16, 10).cast("int")
        out = c
        for letters in alphabets:
            at = F.instr(F.lit(letters), c)
            out = F.when(at > 0, F.substr(F.lit(letters), (at - 1 + draw) % len(letters) + 1, F.lit(1))).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(text, ""), moved), "")


def permuted(text: Column, key: str, alphabets=ALPHABETS) -> Column:
    """A keyed permutation of ``text`` that keeps its length and the alphabet of each character.

    The halves shift each other in turn, so every character depends on all others, and each
    step can be undone: different texts stay different.
    """
    half = F.floor(F.length(text) / 2).cast("int")
    state = F.struct(F.substr(text, F.lit(1), half).alias("l"), F.substr(text, half + 1, F.length(text)).alias("r"))

    def step(s: Column, number: int) -> Column:
        if number % 2:
            return F.struct(_shifted(s["l"], s["r"], f"{key}/{number}", alphabets).alias("l"), s["r"].alias("r"))
        return F.struct(s["l"].alias("l"), _shifted(s["r"], s["l"], f"{key}/{number}", alphabets).alias("r"))

    whole = reduce(lambda s, n: let(s, lambda x: step(x, n)), range(ROUNDS), state)
    return let(whole, lambda s: F.concat(s["l"], s["r"]))


def _renamed(word: Column, key: str) -> Column:
    """Listed given names change places by a keyed rotation; other names are permuted letter by letter."""
    def turned(names: tuple[str, ...]) -> Column:
        turn = F.pmod(F.xxhash64(F.lit(key)), F.lit(len(names) - 1)).cast("int") + 1
        listed = F.array(*map(F.lit, names))
        return F.get(listed, (F.array_position(listed, word).cast("int") - 1 + turn) % len(names))

    # a name that would become a listed one moves on until it becomes another, so no two names meet
    unlisted = F.aggregate(F.sequence(F.lit(1), F.lit(MOST_ALIKE)), permuted(word, key),
                           lambda name, _: F.when(name.isin(*MALE_NAMES, *FEMALE_NAMES), permuted(name, key)).otherwise(name))
    return (F.when(word.isin(*MALE_NAMES), turned(MALE_NAMES)).when(word.isin(*FEMALE_NAMES), turned(FEMALE_NAMES))
            .otherwise(unlisted))


def surrogate(entity: Column, key: str) -> Column:
    """The surrogate of one matched entity."""
    digits = F.regexp_replace(entity, r"\D", "")

    def refilled(changed) -> Column:
        """The digits changed as one number and put back between the separators."""
        return let(let(digits, changed), lambda d: _fill(F.struct(entity.alias("e"), d.alias("d"))))

    def secret(alphabets, text: Column = entity) -> Column:
        """Changed in parts of 64 characters, so that the work grows only with the length."""
        parts = F.regexp_extract_all(text, F.lit("(.{1,64})"), F.lit(1))
        return F.array_join(F.transform(parts, lambda part: permuted(part, key, alphabets)), "")

    kept = F.length(F.regexp_replace(F.regexp_extract(F.regexp_replace(entity, r"[^\d+]", ""), DIALLED_FIRST, 0), r"\+", ""))
    octets = F.split(entity, r"\.")
    address = F.array_join(F.transform(octets, lambda o, i: F.pmod(
        o.cast("int") + F.conv(F.substr(F.sha2(F.concat_ws("|", F.lit(key), i.cast("string"), F.array_join(
            F.slice(octets, 1, i), ".")), 256), F.lit(1), F.lit(4)), 16, 10).cast("int") % 255 + 1,
        F.lit(256)).cast("string")), ".")
    person = F.array_join(F.transform(F.split(entity, " "), lambda word: F.when(
        word.rlike(rf"^(?:(?:{TITLES})\.?|{PARTICLES})$"), word).otherwise(_renamed(word, key))), " ")
    user, host = F.substring_index(entity, "@", 1), F.substring_index(entity, "@", -1)
    top = F.substring_index(host, ".", -1)
    mail = F.concat(secret(ALPHABETS, F.lower(user)), F.lit("@"),
                    permuted(F.lower(F.substr(host, F.lit(1), F.length(host) - F.length(top) - 1)), key), F.lit("."), top)
    start = F.regexp_extract(entity, rf"^(?:{TOKEN_STARTS}|[A-Z]{{2}}(?=\d))", 0)
    return (F.when(entity.contains("@"), mail)
            .when(entity.rlike(f"^(?:{TOKEN_STARTS})") | entity.rlike(f"^{PATTERNS['account']}$"),
                  F.concat(start, secret(ALPHABETS, F.substr(entity, F.length(start) + 1, F.length(entity)))))
            .when(entity.contains(":"), permuted(F.lower(entity), key, HEX[:1]))
            .when(entity.rlike(f"^{PATTERNS['number']}$"), refilled(lambda d: permuted(d, key)))
            .when(entity.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), address)
            .when(entity.rlike(r"^[0-9a-fA-F]{32,}$"), F.when(entity.rlike("[a-f]"), secret(HEX[:1])).otherwise(secret(HEX[1:])))
            .when(entity.rlike(r"^\p{L}"), person)
            .when(entity.rlike(NORTH_AMERICAN_ONLY), refilled(lambda d: _phone(d, key)))
            .when(entity.rlike(f"^{PATTERNS['card']}$"), refilled(lambda d: permuted(d, key)))
            .otherwise(refilled(lambda d: F.concat(F.substr(d, F.lit(1), kept), permuted(F.substr(d, kept + 1, F.length(d)), key)))))


def _phone(digits: Column, key: str) -> Column:
    """The last ten digits of a North American number changed; a country code stays.

    The exchange 555, which belongs to no subscriber, stays too, and what the permutation
    would send there goes where it sends 555, so that different numbers stay different.
    """
    def part(start: int, size: int) -> Column:
        return F.substr(digits, F.length(digits) - start + 1, F.lit(size))

    free, exchange = F.lit("555"), part(7, 3)
    moved = let(permuted(exchange, key), lambda x: F.when(x == free, permuted(free, key)).otherwise(x))
    return let(permuted(F.concat(part(10, 3), part(4, 4)), key), lambda rest: F.concat(
        F.substr(digits, F.lit(1), F.length(digits) - 10), F.substr(rest, F.lit(1), F.lit(3)),
        F.when(exchange == free, free).otherwise(moved), F.substr(rest, F.lit(4), F.lit(4))))


def _fill(s: Column) -> Column:
    """The characters of ``s.e`` with its digits replaced in turn by those of ``s.d``."""
    def put(done: Column, c: Column) -> Column:
        digit = c.between("0", "9")
        return F.struct(F.concat(done["t"], F.when(digit, F.substr(s["d"], done["n"] + 1, F.lit(1))).otherwise(c)).alias("t"),
                        (done["n"] + digit.cast("int")).alias("n"))

    return F.aggregate(F.split(s["e"], ""), F.struct(F.lit("").alias("t"), F.lit(0).alias("n")), put, lambda x: x["t"])


def replace_personal_data(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with every entity in ``column`` replaced, and ``n_entities`` added.

    The text between entities stays as it is, to the character. Null stays null and counts
    no entities; equal texts give equal results. An input column ``n_entities`` is replaced.
    """
    anything = "|".join(f"(?:{p})" for p in PATTERNS.values())
    text = F.col(column)
    likely = text.rlike(rf"@|\d{{3}}|\d\.\d+\.\d|\+\d|\d\d[ /-]\d\d|[0-9A-Fa-f]{{32}}|:[0-9A-Fa-f]{{0,4}}:|{TOKEN_STARTS}|{TITLED}")
    # the words of titled names are looked for in the whole text; they hold letters, hyphens and apostrophes only
    names = F.array_distinct(F.flatten(F.transform(F.regexp_extract_all(text, F.lit(f"({TITLED})"), F.lit(1)), lambda name: F.regexp_extract_all(
        F.regexp_replace(name, rf"^(?:(?:{TITLES})\.? )+", ""), F.lit(f"({NAME_WORD})"), F.lit(1)))))
    wanted = let(names, lambda n: F.when(F.size(n) == 0, F.lit(f"({anything})")).otherwise(F.concat(
        F.lit(rf"({anything}|(?=\p{{Lu}})(?<![\p{{L}}\d])(?:"), F.array_join(n, "|"), F.lit(r")(?![\p{L}\p{M}\d]))"))))
    pieces = F.split(F.regexp_replace(text, wanted, F.lit(f"{MARK}$1{MARK}")), MARK)  # every second one is an entity
    rebuilt = let(pieces, lambda parts: F.when(F.size(parts) > 1, F.struct(
        F.array_join(F.transform(parts, lambda p, i: F.when(i % 2 == 1, surrogate(p, key)).otherwise(p)), "").alias("text"),
        F.floor(F.size(parts) / 2).cast("int").alias("n"))))
    out = docs.withColumn("_parts", F.when(likely, rebuilt))
    return (out.withColumn(column, F.coalesce("_parts.text", column))
            .withColumn("n_entities", F.coalesce("_parts.n", F.lit(0))).drop("_parts"))
