"""Replacing personal data by surrogates of the same kind.

Names, addresses, numbers and access tokens found in the texts get
replacements derived from a secret key. The same entity always gets the same
surrogate, also when it is written with other spacing or punctuation; two
entities never share one, and no surrogate equals an entity found in the
texts. Names keep their gender and script, numbers and tokens their length,
punctuation and letter case.

Distinct entities are collected first. Those whose surrogate is taken are
hashed again until none is left. Only entities are shuffled for that; texts
meet their own replacements by document id and text hash.

A person is a given name of ``given_names`` with a capitalised family name.
Not found are given or family names alone, rarer given names, names in capitals
only or in other scripts than Latin and Cyrillic, postal addresses, and local
phone numbers that have neither a trunk zero, the form 555-123-4567 nor a word
like "tel." before them. A number written with and without its country code
counts as two.

Null and empty texts and texts without entities stay as they are. Equal rows
get equal texts. An empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.given_names import GIVEN_NAMES, any_of
from adpulse.llm.words import doc_key
from adpulse.session import fresh_dir

MOST_ROUNDS = 32

# Surrogates' given names by script and gender, and syllables for their family names.
FEMALE_LATIN = ("Alice", "Anna", "Clara", "Elena", "Emma", "Julia", "Laura", "Lucia", "Maria", "Marie", "Nina", "Paula", "Sarah", "Sofia")
MALE_LATIN = ("Adam", "Carlos", "Daniel", "David", "Felix", "James", "John", "Jonas", "Louis", "Lukas", "Martin", "Paul", "Peter", "Thomas")
FEMALE_CYRILLIC = ("Анна", "Вера", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Татьяна")
MALE_CYRILLIC = ("Алексей", "Андрей", "Борис", "Дмитрий", "Иван", "Михаил", "Николай", "Сергей")
NAMES = {"female_latin": FEMALE_LATIN, "male_latin": MALE_LATIN, "female_cyrillic": FEMALE_CYRILLIC, "male_cyrillic": MALE_CYRILLIC}
LATIN_SYLLABLES = ("ba", "da", "fe", "ga", "ho", "ka", "li", "ma", "ne", "or", "pa", "ri", "sa", "to", "vi", "we")
CYRILLIC_SYLLABLES = ("ба", "ва", "го", "да", "зо", "ка", "ле", "ма", "но", "па", "ра", "со", "та", "фи", "ха", "че")
_ENDINGS = {"female_latin": "", "male_latin": "", "female_cyrillic": "ова", "male_cyrillic": "ов"}

_GIVEN = {kind: sorted({*GIVEN_NAMES[kind], *NAMES[kind]}) for kind in NAMES}
_ANY_GIVEN = any_of([n for names in _GIVEN.values() for n in names]) + r"(?!\p{L})"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"
TOKEN = r"(?=[0-9a-fA-F])(?<![\p{L}\p{N}])(?=[a-fA-F]*+[0-9])[0-9a-fA-F]{32,128}(?![\p{L}\p{N}])"
PHONE = r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,5}\)[ .-]?)?[0-9]{2,5}(?:[ .-]?[0-9]{2,5}){1,4}(?![0-9])"
IP = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
CARD = r"(?<![\p{L}\p{N}])[0-9](?:[ -]?[0-9]){12,18}(?![\p{L}\p{N}])"
_ALONE = r"(?<![\p{L}\p{N}+])(?<![0-9][.,:/-])"
_DATE = r"[0-3][0-9][./-][01][0-9][./-](?:19|20)[0-9]{2}(?![0-9])"
#: Phone numbers without a country code: 555-123-4567, with a trunk zero, or after a word for phone.
LOCAL_PHONE = "(?=[(0-9])(?:" + "|".join((
    _ALONE + r"(?:1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\p{L}\p{N}]|[.-][0-9])",
    _ALONE + rf"(?!{_DATE})(?=\(?0(?:[ ()/.-]{{0,2}}[0-9]){{8,11}}(?![0-9]))"
    r"(?:\(0[0-9]{1,5}\)|0[1-9][0-9]{0,4})[ /.-]?[0-9]{2,8}(?:[ .-][0-9]{2,5}){0,4}(?![\p{L}\p{N}])",
    r"(?<=(?:[Tt]el|[Pp]hone|[Ff]ax|[Mm]obile|[Tt]elefon|[Tt]eléfono|[Tt]éléphone)[.:]{0,2} {0,1})[0-9](?:[ ./-]?[0-9]){5,11}(?![\p{L}\p{N}])")) + ")"
_FAMILY = (r"(?:(?:van|von|de|der|den|del|della|di|da|du|la|le|bin|ben|al|ter) ){0,3}"
           r"(?:\p{Lu}['’])?\p{Lu}\p{L}*\p{Ll}(?:-\p{Lu}\p{L}*\p{Ll})*(?!\p{L})")
PERSON = rf"(?=\p{{Lu}})(?<!\p{{L}}){_ANY_GIVEN}(?:-\p{{Lu}}\p{{Ll}}+)?(?: {_ANY_GIVEN}| \p{{Lu}}\.)? {_FAMILY}"
ENTITY = "|".join((EMAIL, TOKEN, PHONE, IP, CARD, LOCAL_PHONE, PERSON))


def kind_of(entity: Column) -> Column:
    given = F.regexp_extract(entity, r"^\p{L}+", 0)
    person = reduce(lambda found, kind: found.when(given.isin(*_GIVEN[kind]), kind), NAMES, F.when(F.lit(False), ""))
    return F.when(entity.contains("@"), "email").when(entity.startswith("+"), "phone") \
        .when(entity.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"), "ip").when(entity.rlike("^[0-9a-fA-F]{32,}$"), "token") \
        .when(entity.rlike("^([^0-9]*[0-9]){13,}$"), "card").when(entity.rlike("^[(0-9]"), "phone").otherwise(person)


def canonical(kind: Column, entity: Column) -> Column:
    """What all spellings of one entity have in common."""
    return F.when(kind.isin("phone", "card"), F.regexp_replace(entity, "[^0-9]", "")) \
        .when(kind.isin("email", "token"), F.lower(entity)).otherwise(entity)


def _digits(seed: Column, count: Column) -> Column:
    """Decimal digits drawn from a hash."""
    both = F.concat(F.sha2(F.concat(seed, F.lit("/1")), 256), F.sha2(F.concat(seed, F.lit("/2")), 256))
    return F.substring(F.translate(both, "abcdef", "024681"), F.lit(1), count)


def _number(seed: Column, part: str, size: int) -> Column:
    return F.pmod(F.conv(F.substring(F.sha2(F.concat(seed, F.lit("/" + part)), 256), 1, 12), 16, 10).cast("long"), F.lit(size)).cast("int")


def surrogate(kind: Column, plain: Column, attempt: Column, key: str) -> Column:
    """The canonical surrogate of a canonical entity."""
    seed = F.sha2(F.concat_ws("\x00", F.lit(key), kind, plain, attempt.cast("string")), 256)
    digits = _digits(seed, F.length(plain))
    letters = F.translate(F.substring(seed, 1, 10), "0123456789", "ghijklmnop")
    mail = F.concat(letters, F.lit("."), F.substring(digits, 1, 2), F.lit("@mail"), F.substring(digits, 3, 1), F.lit(".example.org"))
    address = F.concat_ws(".", *[(_number(seed, f"ip{k}", 254) + 1).cast("string") for k in range(4)])
    token = F.substring(F.concat(seed, F.sha2(seed, 256)), F.lit(1), F.length(plain))
    found = F.when(kind == "email", mail).when(kind == "ip", address).when(kind == "token", token)
    for name, given in NAMES.items():
        syllables = LATIN_SYLLABLES if name.endswith("latin") else CYRILLIC_SYLLABLES
        family = F.concat(*[F.get(F.array(*map(F.lit, syllables)), _number(seed, f"family{k}", len(syllables))) for k in range(5)])
        found = found.when(kind == name, F.concat(F.get(F.array(*map(F.lit, given)), _number(seed, "given", len(given))),
                                                  F.lit(" "), F.initcap(family), F.lit(_ENDINGS[name])))
    return found.otherwise(digits)


def written_like(entity: Column, kind: Column, replacement: Column) -> Column:
    """The surrogate in the entity's own spacing, punctuation and case."""
    chars = F.split(entity, "")
    digits_before = F.length(F.regexp_replace(entity, "[^0-9]", ""))
    spaced = F.array_join(F.transform(chars, lambda c, i: F.when(c.rlike("[0-9]"), F.substring(
        replacement, digits_before - F.length(F.regexp_replace(F.substring(entity, i + 1, F.length(entity)), "[^0-9]", "")) + 1, F.lit(1))).otherwise(c)), "")
    return F.when(kind.isin("phone", "card"), spaced) \
        .when(kind.isin("email", "token") & (entity == F.upper(entity)), F.upper(replacement)).otherwise(replacement)


def _saved(frame: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def assign(entities: DataFrame, key: str) -> DataFrame:
    """``entities``: distinct (``kind``, ``plain``). Adds their surrogates, all
    different and none equal to an entity of its kind. Of several entities with
    one surrogate, the one that has it longest keeps it."""
    current = entities.withColumn("attempt", F.lit(0))
    real = entities.select("kind", F.col("plain").alias("surrogate"), F.lit(True).alias("real"))
    for _ in range(MOST_ROUNDS):
        given = _saved(current.withColumn("surrogate", surrogate(F.col("kind"), F.col("plain"), F.col("attempt"), key)), "surrogates")
        owner = given.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "plain")).alias("owner"))
        checked = given.join(owner, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left") \
            .withColumn("taken", F.col("real").isNotNull() | (F.col("owner.plain") != F.col("plain")))
        if not checked.where("taken").take(1):
            return given.select("kind", "plain", "surrogate")
        current = checked.select("kind", "plain", (F.col("attempt") + F.col("taken").cast("int")).alias("attempt"))
    raise RuntimeError(f"surrogates still collide after {MOST_ROUNDS} rounds")


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """The documents with surrogates in their texts, and ``n_replaced``."""
    text = F.col("text")
    found = _saved(docs.select(doc_key(docs).alias("doc"), F.xxhash64(text).alias("digest"),
                               F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)))).alias("entity"))
                   .withColumn("kind", kind_of(F.col("entity")))
                   .withColumn("plain", canonical(F.col("kind"), F.col("entity"))), "entities")
    surrogates = assign(found.select("kind", "plain").distinct(), key)
    changes = found.join(surrogates, ["kind", "plain"]) \
        .select("doc", "digest", F.struct("entity", written_like(F.col("entity"), F.col("kind"), F.col("surrogate")).alias("new")).alias("pair")) \
        .groupBy("doc", "digest").agg(F.map_from_entries(F.collect_set("pair")).alias("changes"))

    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), doc_key(docs).alias("doc"), F.xxhash64(text).alias("digest"))
    text, changes_of = F.col("row.text"), F.col("changes")
    between = F.split(text, ENTITY, -1)
    entities = F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))
    rebuilt = F.array_join(F.flatten(F.zip_with(between, entities, lambda a, e: F.array(a, F.coalesce(changes_of[e], F.lit(""))))), "")
    return row.join(changes, ["doc", "digest"], "left") \
        .select("row", F.when(changes_of.isNotNull(), rebuilt).otherwise(text).alias("new_text"),
                F.when(changes_of.isNotNull(), F.size(entities)).otherwise(0).cast("long").alias("n_replaced")) \
        .select(*[F.col("new_text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "n_replaced"], "n_replaced")
