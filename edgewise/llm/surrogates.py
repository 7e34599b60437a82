"""Personal data replaced by surrogates of the same kind.

E-mail and IP addresses, phone, card and social security numbers, credentials
and names after a form of address are found by pattern.  Each gets a surrogate
made from a keyed hash, so the same entity has the same surrogate in every
document, while the key is needed to link the two.  A surrogate keeps the
entity's format: punctuation stays, digits and letters are replaced by their
like, card numbers keep a valid check digit, addresses stay valid, and names
stay in their script and grammatical gender.  Entities whose surrogates would
collide with each other, or with an entity of the corpus, draw again.

An entity is the same however it is written: phone and card numbers in any
grouping, e-mail addresses in any letter case.  Names are replaced word by word,
and every mention of a word of a name in its document is taken for the same
person, with or without a form of address.

Everything here is Spark SQL expressions and joins.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.llm.joins import saved, sized
from edgewise.session import new_work_dir

MASCULINE_TITLES = ("Mr", "Herr", "Herrn", "Monsieur", "Señor", "Господин")
FEMININE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Госпожа")
NEUTRAL_TITLES = ("Dr", "Prof", "Professor", "Доктор")
TITLES = (*MASCULINE_TITLES, *FEMININE_TITLES, *NEUTRAL_TITLES)


def _at_most(n: int, pattern: str) -> str:
    """``pattern`` up to ``n`` times, in a form that may stand in a look-behind."""
    return f"(?:{pattern}" * n + ")?" * n


#: Small words inside names, which stay as they are.
_PARTICLES = _at_most(2, "(?:von|van|der|den|de|del|della|di|da|du|la|le|ten|ter|zu|zum)[ ]")
_NAME_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{L}+"
_NAME = rf"{_NAME_WORD}(?:[ -]{_PARTICLES}{_NAME_WORD}){{0,2}}"
#: What may stand between a form of address and a name: a second one, initials and particles.
_BEFORE_NAME = (r"\.?[ ]" + _at_most(2, r"(?:Dr|Prof)\.?[ ]") + _at_most(3, r"\p{Lu}\.[ ]?")
                + _PARTICLES)


def _after_title(titles: tuple[str, ...]) -> str:
    return (rf"(?=\p{{Lu}})(?<=[ ])(?!(?:Dr|Prof)\b)"
            rf"(?<=(?<![\p{{L}}])(?:{'|'.join(titles)}){_BEFORE_NAME}){_NAME}")


#: What credentials are assigned to, in any case and with any prefix, as in ``"access_token": "``.
_KEYWORD = r"(?i:password|passwd|secret|token|api[_-]?key|(?:access|secret)[_-]key)"
#: A digit of a phone number, with what may separate it from the one before; an IP address is not
#: taken for more digits.
_DIGIT = r"(?:(?:[./-]|[ ](?!\d{1,3}(?:\.\d{1,3}){3})\(?|\(|\)[ ./-]?)?\d)"
#: Numbers with a country code: of a fixed length in the North American and Russian plans, in France
#: and in Spain; national French ones, in pairs; national German ones, after their area code.
_PHONES = "|".join((
    rf"(?:\+|\b00(?=[1-9]\d{{0,2}}[ ./-]))(?:[17]{_DIGIT}{{10}}|3[34](?:[ ]?\(0\))?{_DIGIT}{{9}}"
    rf"|(?![17]|3[34])[2-9]\d{{1,2}}{_DIGIT}{{6,12}})",
    r"\b0[1-9](?:[ .-]\d{2}){4}",
    r"\b0[1-9]\d{1,2}[ /-]\d{6,8}"))

#: How each kind of entity is written, the more specific kinds first.  Each pattern begins with
#: what rules out most places at once.
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "access_key": r"\bAKIA[0-9A-Z]{16}\b",
    "credential": r"(?<=[=: \"'])(?<=[=:][ ]{0,2}[\"']{0,1})"
                  rf"(?<={_KEYWORD}[\"']{{0,1}}[ ]{{0,2}}[=:][ ]{{0,2}}[\"']{{0,1}})"
                  r"[A-Za-z0-9+/_.~-]{8,}",
    "card": r"(?=\d)(?<![\d-])\d{4}([ -]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})(?![\d-])",
    "ip": r"(?=\d)(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "ssn": r"(?=\d)(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?=[+(\d])(?<![\d])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\b\d{3})[ .-]?\d{3}[ .-]\d{4}"
             rf"|{_PHONES})(?!\d)",
    "name": _after_title(TITLES),
}
#: A group of its own per kind would shift the back reference, so cards name theirs.
PATTERN = "|".join(KINDS.values()).replace("([ -]?)", "(?<gap>[ -]?)").replace(r"\1", r"\k<gap>")


def may_be_private(text: Column) -> Column:
    """Whether a text has a character, title or beginning that some kind of entity needs.

    Spares other texts the search for every pattern at every place.
    """
    found = text.rlike("[0-9@=:]") | text.contains("AKIA")
    for title in TITLES:
        found = found | text.contains(title)
    return found


#: Letters of surrogate names: consonants and vowels in turn.
_SYLLABLES = {"latin": ("bdfglmnrstvk", "aeiou"), "cyrillic": ("бдвглмнрстзк", "аеиоу")}


def kind_of(entity: Column) -> Column:
    """The first kind whose pattern the whole entity fits."""
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(KINDS.items()):
        if name not in ("name", "credential"):
            kind = F.when(entity.rlike(f"^(?:{pattern})$"), F.lit(name)).otherwise(kind)
    return kind


def _draw(digest: Column, place: Column, choices: str | Column) -> Column:
    """One of ``choices`` by the hexadecimal digits of ``digest`` at ``place``."""
    choices = F.lit(choices) if isinstance(choices, str) else choices
    at = F.pmod(place * 3, F.lit(125)) + 1
    number = F.conv(F.substring(digest, at, F.lit(4)), 16, 10).cast("int")
    return F.substring(choices, F.pmod(number, F.length(choices)) + 1, F.lit(1))


def _like(text: Column, digest: Column, letters: str = "abcdefghijklmnopqrstuvwxyz") -> Column:
    """``text`` with every ASCII digit and letter replaced by another of its like."""
    def one(c: Column, i: Column) -> Column:
        lower = _draw(digest, i, letters)
        return (F.when(c.rlike("[0-9]"), _draw(digest, i, "0123456789"))
                .when(c.rlike("[a-z]"), lower).when(c.rlike("[A-Z]"), F.upper(lower)).otherwise(c))
    return F.array_join(F.transform(F.split(text, ""), one), "")


def _card(digits: Column, digest: Column) -> Column:
    """A card number of as many digits, with a valid check digit."""
    body = _like(F.substring(digits, F.lit(1), F.length(digits) - 1), digest)
    values = F.transform(F.reverse(F.split(body, "")), lambda c, i: F.when(
        i % 2 == 0, F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))),
                                 c.cast("int") + 1)).otherwise(c.cast("int")))
    total = F.aggregate(values, F.lit(0), lambda a, b: a + b)
    return F.concat(body, F.pmod(10 - total % 10, F.lit(10)).cast("string"))


def _name(kind: Column, word: Column, digest: Column, attempt: Column) -> Column:
    """A word of a name in the same script, longer with each attempt.

    Feminine first names end in "a", masculine ones in a consonant and others in
    "i".  Surnames end alike for everyone, or as they did where that shows gender.
    """
    cyrillic = word.rlike(r"\p{IsCyrillic}")

    def letters(k: int) -> Column:
        return F.when(cyrillic, _SYLLABLES["cyrillic"][k]).otherwise(_SYLLABLES["latin"][k])

    stem = F.substring(F.concat(*(_draw(digest, F.lit(k), letters(k % 2)) for k in range(25))),
                       F.lit(1), F.least(5 + 2 * attempt, F.lit(25)))
    a, i = F.when(cyrillic, "а").otherwise("a"), F.when(cyrillic, "и").otherwise("i")
    ending = (F.when(kind == "feminine_name", a).when(kind == "neutral_name", i)
              .when((kind == "surname") & (~cyrillic | word.rlike("[ая]$")), a).otherwise(""))
    return F.initcap(F.concat(stem, ending))


def same_however_written(kind: Column, entity: Column) -> Column:
    """The form that all ways to write an entity have in common."""
    return (F.when(kind.isin("phone", "card"), F.regexp_replace(entity, "[^0-9]", ""))
            .when(kind == "email", F.lower(entity)).otherwise(entity))


def written_like(kind: Column, entity: Column, chosen: Column) -> Column:
    """A surrogate in the grouping of the number that it replaces."""
    def one(c: Column, i: Column) -> Column:
        place = F.length(F.regexp_replace(F.substring(entity, F.lit(1), i + 1), "[^0-9]", ""))
        return F.when(c.rlike("[0-9]"), F.substring(chosen, place, F.lit(1))).otherwise(c)
    return F.when(kind.isin("phone", "card"), F.array_join(
        F.transform(F.split(entity, ""), one), "")).otherwise(chosen)


def surrogate(kind: Column, entity: Column, attempt: Column, key: str) -> Column:
    """The surrogate that ``key`` gives an entity at its first (0) or a later attempt."""
    digest = F.sha2(F.concat_ws("\u0001", F.lit(key), kind, attempt.cast("string"), entity), 512)
    octets = F.concat_ws(".", *(
        (F.conv(F.substring(digest, 1 + 4 * k, 4), 16, 10).cast("int") % 254 + 1).cast("string")
        for k in range(4)))
    return (F.when(kind == "email", F.concat(
                _like(F.substring_index(entity, "@", 1), digest), F.lit("@"),
                F.substring(digest, 100, 8), F.lit(".example.com")))
            .when(kind == "access_key", F.concat(F.lit("AKIA"), F.upper(
                _like(F.substring(entity, 5, 16), digest))))
            .when(kind == "card", _card(entity, digest))
            .when(kind == "ip", octets)
            .when(kind.endswith("name"), _name(kind, entity, digest, attempt))
            .when((kind == "credential") & entity.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"),
                  _like(entity, digest, "abcdef"))
            .otherwise(_like(entity, digest)))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One distinct ``surrogate`` for each distinct ``kind`` and ``entity``.

    Entities that share a surrogate, or whose surrogate is itself an entity of
    the corpus, draw again, but for the first in order of the name.
    """
    work = new_work_dir(entities.sparkSession, "surrogates")
    known = saved(entities.select("kind", "entity").distinct(), f"{work}/entities")
    drawn = known.withColumn("attempt", F.lit(0))
    turn = 0
    while True:
        drawn = saved(drawn.select("kind", "entity", "attempt", surrogate(
            F.col("kind"), F.col("entity"), F.col("attempt"), key).alias("surrogate")),
            f"{work}/{turn}")
        first = drawn.groupBy("surrogate").agg(F.min(F.struct("attempt", "kind", "entity"))
                                               .alias("first"), F.count("*").alias("n"))
        real = known.select(F.col("entity").alias("surrogate"), F.lit(True).alias("real")).distinct()
        clash = saved(first.join(real, "surrogate", "left").where((F.col("n") > 1) | F.col("real")),
                      f"{work}/clash-{turn}")
        if clash.isEmpty():
            return drawn.select("kind", "entity", "surrogate")
        again = F.col("first").isNotNull() & (F.coalesce("real", F.lit(False)) | (
            F.struct("attempt", "kind", "entity") != F.col("first")))
        drawn = drawn.join(clash, "surrogate", "left").select(
            "kind", "entity", (F.col("attempt") + again.cast("int")).alias("attempt"))
        turn += 1


def _name_words(found: DataFrame) -> DataFrame:
    """``id, text_hash, word, kind`` for the words of the names in ``found``, particles left out."""
    words = F.filter(F.split("entity", "[ -]"), lambda w: w.rlike(r"^\p{Lu}"))
    return found.where("kind like '%name'").select(
        "id", "text_hash", "kind", words.alias("words")).select(
        "id", "text_hash", "kind", F.size("words").alias("n"), F.posexplode("words").alias("at", "word")
        ).select("id", "text_hash", "word", F.when(F.col("at") == F.col("n") - 1, "surname")
                 .otherwise(F.col("kind")).alias("kind")).distinct()


def _replace_mentions(text: Column, names: Column) -> Column:
    """``text`` with every word that is a key of the map ``names`` replaced by its value."""
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(F.map_keys(names), "|"), F.lit(r")(?!\p{L})"))
    mentions = F.regexp_extract_all(text, pattern, F.lit(0))
    return F.array_join(F.transform(F.split(text, pattern, -1), lambda part, i: F.concat(
        part, F.coalesce(F.element_at(names, F.get(mentions, i)), F.lit("")))), "")


def replace_private(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    key: str | None = None, count_col: str | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced; all rows and columns stay.

    ``count_col`` adds the number of entities found, further mentions of a name
    not counted.  Null texts stay null, empty ones empty; rows with the same id are
    treated each by its own text.  Who has ``key`` can test a guess about an entity,
    so keep it secret.  Without one, a key is drawn for this call and forgotten,
    and surrogates differ from those of any other call.
    """
    key = key or secrets.token_hex(32)
    work = new_work_dir(docs.sparkSession, "private")
    text = docs[text_col].cast("string")
    searched = F.when(may_be_private(text), text)
    matches = F.regexp_extract_all(searched, F.lit(PATTERN), F.lit(0))
    before = F.transform(F.split(searched, PATTERN, -1), lambda part: F.right(part, F.lit(60)))
    found = (docs.select(docs[id_col].alias("id"), F.xxhash64(text).alias("text_hash"),
                         F.arrays_zip(matches.alias("entity"), before.alias("before")).alias("m"))
             .select("id", "text_hash", F.posexplode("m").alias("place", "m"))
             .where("m.entity is not null"))
    title = F.regexp_extract("m.before", rf"(?<!\p{{L}})({'|'.join(TITLES)}){_BEFORE_NAME}$", 1)
    kind = (F.when(title.isin(*FEMININE_TITLES), "feminine_name")
            .when(title.isin(*MASCULINE_TITLES), "masculine_name")
            .when(title.isin(*NEUTRAL_TITLES), "neutral_name")
            .otherwise(F.coalesce(kind_of(F.col("m.entity")), F.lit("credential"))))
    found = saved(found.select("id", "text_hash", "place", F.col("m.entity").alias("written"), kind.alias("kind"))
                  .withColumn("entity", same_however_written(F.col("kind"), F.col("written"))),
                  f"{work}/found")
    words = saved(_name_words(found), f"{work}/words")
    others = found.where("kind not like '%name'")
    chosen = assign_surrogates(others.select("kind", "entity").union(words.select("kind", "word")), key)

    # Names keep their place here and are replaced with all their other mentions afterwards.
    placed = others.join(chosen, ["kind", "entity"]).select(
        "id", "text_hash", "place", written_like(F.col("kind"), F.col("written"), F.col("surrogate"))
        .alias("new")).union(found.where("kind like '%name'").select("id", "text_hash", "place", "written"))
    named = words.withColumnRenamed("word", "entity").join(chosen, ["kind", "entity"]).groupBy(
        "id", "text_hash", "entity").agg(F.min(F.struct("kind", "surrogate"))["surrogate"].alias("new"))
    by_text = saved(
        placed.select("id", "text_hash", F.struct("place", "new").alias("part"),
                      F.lit(None).cast("struct<entity:string,new:string>").alias("name"))
        .union(named.select("id", "text_hash", F.lit(None).cast("struct<place:int,new:string>"),
                            F.struct("entity", "new")))
        .groupBy("id", "text_hash").agg(
            F.transform(F.sort_array(F.collect_set("part")), lambda s: s["new"]).alias("surrogates"),
            F.map_from_entries(F.collect_set("name")).alias("names"))
        .select(F.col("id").alias("private_id"), F.col("text_hash").alias("private_text"),
                "surrogates", "names"), f"{work}/by_text")
    joined = docs.join(sized(by_text),
                       docs[id_col].eqNullSafe(by_text["private_id"])
                       & (F.xxhash64(text) == by_text["private_text"]), "left")
    rebuilt = F.array_join(F.transform(F.split(text, PATTERN, -1), lambda part, i: F.concat(
        part, F.coalesce(F.get(by_text["surrogates"], i), F.lit("")))), "")
    changed = F.when(by_text["surrogates"].isNotNull(), rebuilt)
    columns = [docs[c] for c in docs.columns]
    rows = joined.select(F.struct(*columns).alias("row"), changed.alias("changed"),
                         by_text["names"].alias("names"),
                         F.coalesce(F.size(by_text["surrogates"]), F.lit(0)).alias("n_found"))
    replaced = F.when(F.size("names") > 0, _replace_mentions(F.col("changed"), F.col("names"))).otherwise(
        F.col("changed"))
    columns = [F.when(F.col("changed").isNull(), F.col("row")[c]).otherwise(replaced).alias(c)
               if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    if count_col:
        columns.append(F.col("n_found").alias(count_col))
    return rows.select(*columns)
