"""Replacement of personal data in texts by keyed surrogates.

Every distinct person, address, number or secret gets one surrogate of its own kind and shape,
wherever it occurs: e-mail addresses stay addresses, digits stay digits in the same layout, card
numbers stay valid, and names keep title, gender and script. Without the key, surrogates can't be
traced back. Two different originals never share a surrogate, and none is itself an original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from refinery.llm.columns import others
from refinery.session import fresh_folder

#: Repeated groups never give back what they took: that would need a stack as deep as the address is long.
EMAIL = r"(?<![\p{L}\p{N}_.+-])[\p{L}\p{N}_.+-]++@[\w-]++(?:\.[\w-]++)++"
IP = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"
CARD = r"(?<![\w.])\d{4}(?:[ -]?\d{4}){3}(?!\w)"
PHONE = r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
#: Numbers after a plus sign, of 8 to 15 digits in any grouping.
ABROAD = r"(?<![\w.+])\+\d(?:[ ./()-]{0,3}\d){7,14}(?!\w)"
#: National forms: pairs after 0 and a digit; an area code with 0; three groups, or pairs, after 6, 7 or 9; 8 and an area code.
NATIONAL = (r"(?<![\w.+])(?:0[1-9](?<gap>[ .-]?)\d{2}(?:\k<gap>\d{2}){3}"
            r"|(?:\(0[1-9]\d{1,4}\) ?|0[1-9]\d{1,3}[ /-])(?:\d{3,4}[ -]?\d{3,5}|\d{2}(?: \d{2}){2,3})"
            r"|[679]\d{2}(?: \d{3}){2}|[679]\d{2}(?: \d{2}){3}|9\d \d{3} \d{2} \d{2}"
            r"|8[ -]?(?:\(\d{3}\)|\d{3})[ -]\d{3}[ -]\d{2}[ -]\d{2})(?!\w)")
#: Card numbers of other lengths and groupings, if their check digit is right.
NUMBER = r"(?<![\w.])(?:\d{13,19}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{4}(?:[ -]\d{4}){2}[ -]\d{1,3})(?!\w)"
IP6 = (r"(?<![\w:.])(?=[0-9A-Fa-f]{0,4}:)(?=[A-Fa-f:]*\d|(?:[A-Fa-f]+:+){2})(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
       r"|(?:[0-9A-Fa-f]{1,4}:){1,7}(?::[0-9A-Fa-f]{1,4}){1,6}|(?:[0-9A-Fa-f]{1,4}:){1,7}:|:(?::[0-9A-Fa-f]{1,4}){1,7})(?![\w:]|\.\d)")
#: Tokens may have parts joined by dots; passwords may hold any characters but white space and quotes.
SECRET = (r"(?:(?i:(?<=\bpassword))\s*[=:]\s*[\"']?[^\s\"']{7,}[^\s\"'.,;:?)]"
          r"|(?i:(?<=\btoken)|(?<=\bsecret)|(?<=\bapi[_-]?key))\s*[=:]\s*[\"']?[A-Za-z0-9+/_-]{8,}(?:\.[A-Za-z0-9+/_=-]++)*+)")
MALE, FEMALE = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "господин"), ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа")
NEUTRAL = ("Dr", "Prof")
NAME = rf"\b(?:{'|'.join(MALE + FEMALE + NEUTRAL)})\b\.? \p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+)?"
#: Addresses and secrets longer than this get surrogates of ordinary length.
LONGEST = 256
#: What is looked for, in the order of precedence.
KINDS = {"email": EMAIL, "card": CARD, "ip": IP, "phone": f"(?:{PHONE})|(?:{ABROAD})|(?:{NATIONAL})", "number": NUMBER, "ip6": IP6, "secret": SECRET, "name": NAME}
#: Kinds by the characters that their mentions begin with, which alone rule out most places in a text.
BEGINS = {r"[\p{L}\p{N}_.+-]": ["email"], r"[\d+(]": ["card", "ip", "phone", "number"], "[0-9A-Fa-f:]": ["ip6"], r"[\s=:]": ["secret"],
          f"[{''.join(sorted({t[0] for t in MALE + FEMALE + NEUTRAL}))}]": ["name"]}
ANY = "|".join(f"(?={begin})(?:{'|'.join(f'(?:{KINDS[k]})' for k in kinds)})" for begin, kinds in BEGINS.items())

#: Given names by script and gender, and the syllables that surnames are made of.
GIVEN = {
    ("latin", "male"): ["Adam", "Bruno", "David", "Emil", "Felix", "Hugo", "Jonas", "Leon", "Martin", "Oscar", "Paul", "Simon"],
    ("latin", "female"): ["Anna", "Clara", "Diana", "Emma", "Flora", "Helena", "Julia", "Laura", "Maria", "Nora", "Paula", "Sara"],
    ("cyrillic", "male"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Иван", "Максим", "Олег", "Павел", "Роман"],
    ("cyrillic", "female"): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья", "Юлия"],
}
SYLLABLES = {
    "latin": ["ba", "del", "fin", "gar", "hol", "ka", "lin", "mor", "nes", "pra", "ros", "san", "tor", "ul", "ven", "wil"],
    "cyrillic": ["ба", "вел", "гор", "дан", "ка", "лин", "мор", "нес", "пра", "рос", "сан", "тор", "ул", "фин"],
}


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, r"\D", "")


def _kind(found: Column) -> Column:
    """The kind of a mention; null for a number that is no card's."""
    kind = F.lit("name")
    for name, pattern in reversed(list(KINDS.items())):
        if name == "secret":
            pattern = r"\s*[=:].*"
        value = F.when(F.call_function("luhn_check", _digits(found)), "card") if name == "number" else F.lit(name)
        kind = F.when(found.rlike(f"^(?:{pattern})$"), value).otherwise(kind)
    return kind


def _bare_groups(groups: Column) -> Column:
    """An IPv6 address of eight groups, without leading zeros."""
    return F.array_join(F.transform(groups, lambda g: F.regexp_replace(g, "^0+(?=.)", "")), ":")


def _full_address(found: Column) -> Column:
    """An IPv6 address in its one full spelling."""
    ends = [F.filter(F.split(F.coalesce(F.get(F.split(F.lower(found), "::"), F.lit(i)), F.lit("")), ":"), lambda g: g != "") for i in (0, 1)]
    zeros = F.array_repeat(F.lit("0"), F.lit(8) - F.size(ends[0]) - F.size(ends[1]))
    return _bare_groups(F.concat(ends[0], zeros, ends[1]))


def _same(kind: Column, found: Column) -> Column:
    """What all mentions of one entity share: letters in lower case, or the digits alone; a hash of very long addresses and secrets."""
    short = lambda c: F.when(F.length(c) > LONGEST, F.sha2(c, 256)).otherwise(c)
    bare = F.regexp_replace(found, r"^\s*[=:]\s*[\"']?", "")
    return (F.when(kind.isin("phone", "card"), _digits(found)).when(kind == "secret", short(bare)).when(kind == "ip6", _full_address(found))
            .when(kind == "email", short(F.lower(found))).otherwise(found))


def _pick(values: list[str], seed: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (F.pmod(seed, F.lit(len(values))) + 1).cast("int"))


def _name(same: Column, key: str, attempt: int) -> Column:
    """Title and number of words stay; each word gets the same surrogate in every name that holds it.

    Surnames get longer with each attempt, so that there are enough for any number of names.
    """
    words = F.split(same, " ")
    first = F.get(words, F.lit(0))
    cyrillic = same.rlike(r"\p{IsCyrillic}")
    female, neutral = first.rlike(f"^(?:{'|'.join(FEMALE)})\\b"), first.rlike(f"^(?:{'|'.join(NEUTRAL)})\\b")

    def seed(word: Column, part: int) -> Column:
        return F.xxhash64(F.sha2(F.concat_ws("|", F.lit(key), word, F.lit(str(attempt)), F.lit(part)), 256))

    def given(script: str, word: Column) -> Column:
        male_name, female_name = (_pick(GIVEN[script, g], seed(word, 0)) for g in ("male", "female"))
        return F.when(female | (neutral & (seed(word, -1) % 2 == 0)), female_name).otherwise(male_name)

    def surname(script: str, word: Column) -> Column:
        return F.initcap(F.concat(*[_pick(SYLLABLES[script], seed(word, k)) for k in range(1, 5 + attempt)]))

    def word(i: Column, w: Column) -> Column:
        last = i == F.size(words) - 1
        return F.when(i == 0, w).when(last & cyrillic, surname("cyrillic", w)).when(last, surname("latin", w)).when(cyrillic, given("cyrillic", w)).otherwise(given("latin", w))

    return F.array_join(F.transform(words, lambda w, i: word(i, w)), " ")


def _luhn_digit(digits: Column) -> Column:
    """The check digit that makes a valid card number of the digits before it."""
    return F.get(F.filter(F.array(*map(F.lit, "0123456789")), lambda d: F.call_function("luhn_check", F.concat(digits, d))), F.lit(0))


def surrogate(kind: Column, same: Column, key: str, attempt: int) -> Column:
    """The surrogate of an entity; another attempt gives another one."""
    digest = F.concat(*[F.sha2(F.concat_ws("|", F.lit(key), kind, same, F.lit(str(attempt)), F.lit(k)), 256) for k in range(2)])
    digits, letters = F.translate(digest, "abcdef", "012345"), F.translate(digest, "0123456789", "ghijklmnop")
    at = lambda text, i: F.substring(text, i % 128 + 1, 1)
    hexadecimal = same.rlike("^[0-9a-f]+$")
    shaped = F.array_join(F.transform(F.split(same, ""), lambda c, i: (
        F.when(hexadecimal, at(digest, i)).when(c.rlike("[0-9]"), at(digits, i)).when(c.rlike("[a-z]"), at(letters, i))
        .when(c.rlike("[A-Z]"), F.upper(at(letters, i))).when(c.rlike(r"[^\x00-\x7F]"), at(letters, i)).otherwise(c))), "")
    octets = F.concat_ws(".", *[(F.conv(F.substring(digest, 2 * k + 1, 2), 16, 10).cast("int") % 254 + 1).cast("string") for k in range(4)])
    mail = F.concat(F.regexp_extract(shaped, "^[^@]+", 0), F.lit("@"), F.substring(letters, 100, 6), F.lit(".example.com"))
    card = F.concat(F.substring(same, 1, 1), F.substring(digits, F.lit(1), F.length(same) - 2))
    groups = F.array(F.lit("2001"), F.lit("db8"), *[F.substring(digest, 4 * k + 1, 4) for k in range(6)])
    # A phone number keeps its country code or leading 0. There are few short ones, so later attempts add digits.
    n = F.length(same)
    code = F.when(same.startswith("0"), 1).when(n <= 10, 0).when((n == 11) & same.rlike("^[178]"), 1).otherwise(F.least(F.greatest(n - 10, F.lit(2)), F.lit(3)))
    phone = F.concat(F.substring(same, F.lit(1), code), F.lit("2"), F.substring(digits, F.lit(1), n - code - 1 + max(0, attempt - 1)))
    return (F.when(kind == "email", mail).when(kind == "ip", octets).when(kind == "ip6", _bare_groups(groups)).when(kind == "card", F.concat(card, _luhn_digit(card)))
            .when(kind == "phone", phone).when(kind == "secret", shaped).otherwise(_name(same, key, attempt)))


def dictionary(entities: DataFrame, key: str) -> DataFrame:
    """From distinct (kind, same): those and `surrogate`, distinct within its kind and never an original.

    Whatever collides tries again until nothing does; each round's entities are written first.
    """
    spark, rounds, attempt = entities.sparkSession, [], 0
    originals = entities
    while True:
        tried = entities.withColumn("surrogate", surrogate(F.col("kind"), F.col("same"), key, attempt))
        path = fresh_folder(spark, "surrogates")
        tried.write.parquet(path)
        tried = spark.read.parquet(path)
        taken = tried.groupBy("kind", "surrogate").agg(F.min("same").alias("holder"))
        used = originals.select("kind", F.col("same").alias("surrogate"))
        for earlier in rounds:
            used = used.unionByName(earlier.select("kind", "surrogate"))
        free = taken.join(used, ["kind", "surrogate"], "left_anti")
        good = tried.join(free, ["kind", "surrogate"]).filter("same = holder").select("kind", "same", "surrogate")
        rounds.append(good)
        rest = tried.join(good, ["kind", "same"], "left_anti").select("kind", "same")
        if rest.isEmpty():
            break
        entities, attempt = rest, attempt + 1
    result = rounds[0]
    for more in rounds[1:]:
        result = result.unionByName(more)
    return result


def _written(kind: Column, found: Column, new: Column) -> Column:
    """The surrogate in the layout of the mention it replaces."""
    gaps = F.split(found, r"\d")
    digits = F.array_join(F.zip_with(gaps, F.split(new, ""), lambda g, d: F.concat(F.coalesce(g, F.lit("")), F.coalesce(d, F.lit("")))), "")
    mail = F.when(F.upper(found) == found, F.upper(new)).otherwise(new)
    return (F.when(kind.isin("phone", "card"), digits).when(kind == "email", mail)
            .when(kind == "secret", F.concat(F.regexp_extract(found, r"^\s*[=:]\s*[\"']?", 0), new)).otherwise(new))


def replace_personal_data(df: DataFrame, key: str, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows of df with the personal data in their texts replaced, and `n_replaced`, its number of mentions.

    E-mail and IP addresses, phone and card numbers, secrets after `token =` and the like, and names
    after a title are found. Rows may repeat `doc` or have none.
    Texts without personal data, nulls and empty ones stay as they are. Columns called n_replaced
    are replaced.
    """
    # A row is known by its text too, as several may have no `doc`.
    mentions = df.select(F.col(doc).alias("_doc"), F.xxhash64(text).alias("_hash"), F.posexplode(F.regexp_extract_all(F.col(text), F.lit(ANY), F.lit(0))).alias("place", "found"))
    mentions = mentions.distinct().withColumn("kind", _kind(F.col("found"))).withColumn("same", _same(F.col("kind"), F.col("found")))
    path = fresh_folder(df.sparkSession, "mentions")
    mentions.write.parquet(path)
    mentions = df.sparkSession.read.parquet(path)
    known = dictionary(mentions.filter("kind is not null").select("kind", "same").distinct(), key)
    new = mentions.join(known, ["kind", "same"], "left").select(
        "_doc", "_hash", "place", F.when(F.col("kind").isNull(), F.col("found")).otherwise(_written(F.col("kind"), F.col("found"), F.col("surrogate"))).alias("new"), F.col("kind").isNotNull().cast("int").alias("hit"))
    new = new.groupBy("_doc", "_hash").agg(F.sum("hit").cast("int").alias("_hits"), F.array_sort(F.collect_list(F.struct("place", "new"))).alias("_new"))
    # Only texts with personal data are joined; the others stay where they are.
    rows, concerned = df.select(*others(df, "n_replaced")), F.coalesce(F.col(text).rlike(ANY), F.lit(False))
    gaps = F.split(text, ANY)
    whole = F.array_join(F.zip_with(gaps, "_new", lambda g, n: F.concat(g, F.coalesce(n["new"], F.lit("")))), "")
    replaced = rows.filter(concerned).join(new, F.col(doc).eqNullSafe(F.col("_doc")) & (F.xxhash64(text) == F.col("_hash")))
    replaced = replaced.withColumn(text, whole).withColumn("n_replaced", F.col("_hits")).drop("_doc", "_hash", "_hits", "_new")
    return rows.filter(~concerned).withColumn("n_replaced", F.lit(0)).unionByName(replaced)
