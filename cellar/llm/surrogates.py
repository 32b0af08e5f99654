"""Surrogates for personal data: the same entity gets the same stand-in everywhere.

Detected entities are replaced letter by letter and digit by digit, by a keyed
hash of their normalized form, so a stand-in keeps the type, script, case and
punctuation of what it replaces.  The distinct entities are checked against each
other, and one whose stand-in is taken draws again.  People are renamed part by
part: a first name becomes another one of the same gender, and whoever is called
by surname or first name alone later in a text gets that part of the new name.
All steps are DataFrame expressions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.llm.staging import stage

# Country codes of phone numbers, by their length.
COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d{2})"
TITLES = r"(?:Mrs?|Ms|Dr|Herr|Frau|Señora?|Sra?|Monsieur|Madame|Mme)"
# Common first names in English, German, French and Spanish, without those that are
# also usual words or places.
WOMEN = """Agnes Alexandra Alice Alicia Amanda Amelia Ana Andrea Angela Angelika Anita Anja Ann Anna Anne Annette Astrid
    Barbara Beatriz Birgit Brigitte Camille Carmen Carol Caroline Catherine Cécile Céline Charlotte Chloé Christina
    Christine Claire Claudia Concepción Cristina Cynthia Daniela Deborah Donna Dorothy Elena Elisabeth Elizabeth Élodie
    Emily Emma Émilie Erika Esther Eva Françoise Gabriele Gisela Hannah Heather Heike Helen Helena Helga Ingrid Irene
    Isabel Isabelle Jacqueline Jane Janet Jeanne Jennifer Jessica Joan Juana Judith Julia Julie Karen Karin Katharina
    Kathleen Katrin Kimberly Laura Léa Lena Linda Lisa Louise Lucía Manon Manuela Margaret Margarita María Maria Marie
    Marion Marta Martina Martine Mary Mathilde Melissa Michelle Monica Monika Monique Nancy Natalia Nathalie Nicole Pamela
    Patricia Paula Petra Pilar Rachel Rebecca Renate Rosario Ruth Sabine Samantha Sandra Sara Sarah Sharon Silvia Simone
    Sofía Sophia Sophie Stefanie Stephanie Susan Susanne Sylvie Teresa Theresa Ulrike Ursula Valérie Vanessa Véronique
    Victoria Virginie Yvonne""".split()
MEN = """Aaron Adam Adrian Alain Alan Albert Alejandro Alexander Alexandre Alfonso Alfred Andreas Andrés Andrew Anthony
    Antoine Antonio Arthur Benjamin Bernard Bernd Bernhard Brandon Brian Bruno Carl Carlos Charles Christian Christoph
    Christophe Christopher Daniel David Denis Dennis Diego Dieter Dietmar Donald Edward Enrique Eric Éric Felix Fernando
    Florian Francisco François Franz Friedrich Gabriel Gary Georg George Gérard Gerhard Gregory Guillaume Günter Günther
    Hans Heinrich Heinz Helmut Henri Henry Herbert Horst Hugo Ignacio Jacques Jakob James Jan Jason Javier Jean Jeffrey
    Jérôme Jesús Joachim Johann Johannes John Jonathan Jorge José Josef Joseph Joshua Juan Julian Julien Jürgen Karl
    Kenneth Kevin Klaus Kurt Larry Laurent Leon Louis Lucas Luis Lukas Manfred Manuel Marcel Marco Marcus Markus Martin
    Mateo Matthew Matthias Maximilian Michael Michel Miguel Nicholas Nicolas Olaf Olivier Oscar Oskar Otto Pablo Pascal
    Patrick Paul Pedro Peter Philip Philipp Philippe Pierre Rafael Rainer Ralf Ramón Raúl Richard Robert Roberto Roger
    Roland Ronald Ryan Samuel Scott Sebastian Sébastien Sergio Simon Stefan Stéphane Stephen Steven Thierry Thomas Timothy
    Tobias Ulrich Uwe Vicente Vincent Walter Werner William Wolfgang Xavier Yves""".split()
INITIALS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЩЭЮЯ"]


def _any_name(names: list[str]) -> str:
    """A pattern of all names, by first letter, so that most words are given up at once."""
    letters = sorted({name[0] for name in names})
    return "(?:" + "|".join(f"{c}(?:{'|'.join(sorted({n[1:] for n in names if n[0] == c}))})" for c in letters) + ")"


# A capital letter and more letters; an apostrophe belongs to O'Neill, but not to Neill's.
IN_NAME = r"(?:[\p{L}\p{M}]|['’](?=\p{L}{2}))"
PART = rf"\p{{Lu}}{IN_NAME}+"
NAME_WORD = rf"(?<![\p{{L}}\p{{M}}'’])\p{{Lu}}{IN_NAME}*"
# More parts of a name: initials, words such as "von" and "de la", and names.
MORE = rf"(?:[ -](?:\p{{Lu}}\. ?){{0,2}}(?:(?:van|von|zu|de|der|den|del|du|la|di|y) ){{0,3}}{PART})"
SAYS_NAME = (r"(?:[Mm]y name is|[Ii]ch heiße|[Mm]ein Name ist|[Jj]e m['’]appelle|[Mm]on nom est|[Mm]e llamo|"
             r"[Mm]i nombre es|Name:|Nom:|Nombre:) ")

# What is detected, in order of precedence: type and pattern.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+",
    "key": r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)",
    "secret": r"(?<=[=:\s\x22'])(?<=(?:token|secret|password|api.?key)\s{0,2}[=:]\s{0,2}[\x22']?)[\w+/=-]{12,}",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "card": r"(?<![\w.+-])\d(?:[ -]?\d){12,18}(?![\w]|[.-]\d)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?![\w]|[.-]\d)"
             # With a country code, 8 to 15 digits in any grouping.
             rf"|(?<![\w+])(?:\+|00(?=\d{{1,3}}[ .-])){COUNTRY}(?:[ ()./-]{{0,3}}\d){{6,13}}(?![\w]|[.-]\d)"
             # French and German numbers as they are dialled within the country.
             r"|(?<![\w+.-])0[1-9](?:[ .-]\d{2}){4}(?![\w]|[.-]\d)"
             r"|(?<![\w+.-])(?:\(0[1-9]\d{1,3}\)|0[1-9]\d{1,3})(?: ?[/-] ?| )\d{3,4}(?: ?\d){2,5}(?![\w]|[.-]\d)",
    "person": rf"(?<!\w)(?:{TITLES}\.? (?:(?:van|von|de|du|del|la) ){{0,2}}{PART}{MORE}*"
              rf"|{_any_name([form for name in WOMEN + MEN for form in (name, name.upper())])}(?!\p{{L}}){MORE}+|(?<={SAYS_NAME}){PART}{MORE}*)",
}
# No pattern starts within a word; saying so first skips most places at once.
ANY = rf"(?<!\w)(?:{'|'.join(PATTERNS.values())})"

# Which characters are replaced by which, in lower case; the first rule that fits counts.
# Vowels come with the "a" first, which often marks women's names at the end.
LETTERS = [
    ("[0-9]", "0123456789"),
    ("[aàáâãäåāăą]", "aeiouy"), ("[eiouyæèéêëēėęěìíîïīįıòóôõöøōőœùúûüūůűųýÿ]", "aeiouy"),
    (r"\p{IsLatin}", "bcdfghjklmnpqrstvwxz"),
    ("[αά]", "αειουω"), ("[εηιουωέήίόύώϊϋΐΰ]", "αειουω"), (r"\p{IsGreek}", "βγδζθκλμνξπρτφχψ"),
    ("[ая]", "аеиоу"), ("[еёиоуыэюіїє]", "аеиоу"), (r"\p{IsCyrillic}", "бвгдклмнпрст"),
    (r"\p{IsArmenian}", "աբգդեզիլխկհմնոպռսվտրքօ"),
    (r"\p{L}", "aeiouy"),
]
HEX = "0123456789abcdef"
# Draws before a stand-in may be longer than what it replaces.
SAME_LENGTH_DRAWS = 3


def entity_type(entity: Column) -> Column:
    """The first type whose pattern fits the whole entity.

    Secrets and some names are known by the words before them only.  Of these,
    names have several parts or are short.
    """
    found = F.when(entity.rlike(f"^{PART}{MORE}*$") & (entity.contains(" ") | (F.length(entity) < 12)),
                   "person").otherwise("secret")
    for name, pattern in reversed(PATTERNS.items()):
        if name != "secret":
            found = F.when(entity.rlike(f"^(?:{pattern})$"), name).otherwise(found)
    return found


def kept_letters(kind: Column, entity: Column) -> Column:
    """How many characters at the start stay: titles, prefixes and country codes."""
    title = F.length(F.regexp_extract(entity, rf"^{TITLES}\.? ", 0))
    code = F.length(F.regexp_extract(entity, rf"^(?:(?:\+|00(?=\d{{1,3}}[ .-])){COUNTRY}[ .-]?)?\(?", 0))
    return (F.when(kind == "person", title).when(kind == "phone", code).when(kind == "key", 4)
             .when(kind == "iban", 2).when(kind == "card", 1).otherwise(0))


def next_names(key: str) -> dict[str, str]:
    """For every common first name and initial, in lower case, another of its kind.
    Each kind is one circle in an order that depends on ``key``, so no two get the same."""
    out = {}
    for kind in (WOMEN, MEN, *INITIALS):
        order = sorted(kind, key=lambda name: hashlib.sha256(f"{key}|{name}".encode()).digest())
        out |= {name.lower(): after for name, after in zip(order, order[1:] + order[:1])}
    return out


def _known_name(word: Column, key: str) -> Column:
    """What a common first name or an initial becomes; null for other words."""
    names = next_names(key)
    table = F.map_from_arrays(F.array(*map(F.lit, names)), F.array(*map(F.lit, names.values())))
    return F.try_element_at(table, F.lower(word))


def _in_capitals(word: Column) -> Column:
    return (F.length(word) > 1) & (word == F.upper(word))


def _drawn(entity: Column, start: Column, digest: Column, hexadecimal: Column, name: Column) -> Column:
    """Replace every letter and digit after ``start`` by one of its group, and leave out
    accents that are characters of their own.  A ``name`` ends in "a" if it did before."""
    def letter(c: Column, i: Column) -> Column:
        number = F.conv(F.substring(digest, F.greatest(F.lit(0), 2 * (i - start)) % 248 + 1, F.lit(4)), 16, 10).cast("int")
        low, ends = F.lower(c), name & (i == F.length(entity) - 1)
        out = F.when(hexadecimal & (F.instr(F.lit(HEX), c) > 0), F.substring(F.lit(HEX), number % 16 + 1, F.lit(1)))
        for members, group in LETTERS:
            drawn = F.substring(F.lit(group), number % len(group) + 1, F.lit(1))
            if members[1] in "aαа":
                drawn = F.when(ends, group[0]).otherwise(drawn)
            elif group[0] in "aαа":
                drawn = F.when(ends, F.substring(F.lit(group), number % (len(group) - 1) + 2, F.lit(1))).otherwise(drawn)
            elif group[0] == "β":
                drawn = F.when(ends, "ς").otherwise(drawn)
            out = out.when(low.rlike(members), F.when(c == low, drawn).otherwise(F.upper(drawn)))
        return F.when(i < start, c).otherwise(out.when(c.rlike(r"\p{M}"), "").otherwise(c))
    return F.array_join(F.transform(F.split(entity, ""), letter), "")


def _luhn(digits: Column) -> Column:
    """Last digit that makes the number before it valid."""
    def add(total: Column, x: Column) -> Column:
        return total + x
    values = F.transform(F.reverse(F.split(digits, "")), lambda c, i: F.when(
        i % 2 == 0, F.expr("0") + c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int")))
    return ((10 - F.aggregate(values, F.lit(0), add) % 10) % 10).cast("string")


def with_surrogates(table: DataFrame, key: str) -> DataFrame:
    """Add ``surrogate`` to ``table(entity, type, attempt)``.

    It depends on the normalized entity alone, so other spellings of a phone
    number or card get the same digits.  Each step is a column of its own, which
    keeps digests from being computed anew for every letter.
    """
    kind, entity, attempt = F.col("type"), F.col("entity"), F.col("attempt")
    start, digest, plain = F.col("_start"), F.col("_digest"), F.col("_plain")
    compact, drawn, checked = F.col("_compact"), F.col("_drawn"), F.col("_checked")
    numbers = kind.isin("phone", "card", "ssn")
    digits = lambda text: F.regexp_replace(text, r"\D", "")
    but_last = lambda text: F.substring(text, F.lit(1), F.length(text) - 1)
    after_start = lambda text: F.substring(text, start + 1, F.length(text))
    # Short entities may have no free stand-in of their length, so later draws are longer.
    more = F.greatest(F.lit(0), attempt - SAME_LENGTH_DRAWS)
    longer = F.when(kind == "name", F.concat(entity, F.repeat(F.substring(entity, -1, 1), more))).otherwise(
        F.concat(F.substring(entity, F.lit(1), start), F.repeat(F.lit("a"), more), after_start(entity)))
    steps = table.withColumn("_start", kept_letters(kind, entity))
    steps = steps.withColumn("_plain", F.when(numbers, digits(after_start(entity))).otherwise(F.lower(entity)))
    steps = steps.withColumns({
        "_digest": F.concat(*(F.sha2(F.concat_ws("|", F.lit(key), F.lit(str(n)), kind, plain, attempt.cast("string")), 256)
                              for n in range(4))),
        "_compact": F.when(numbers, F.concat(F.substring(entity, F.lit(1), start), plain)).otherwise(longer)})
    steps = steps.withColumn("_drawn", _drawn(
        compact, start, digest, (kind == "secret") & entity.rlike("^[0-9a-f]+$"), kind == "name"))
    valid_card = (kind == "card") & (F.substring(compact, -1, 1) == _luhn(but_last(compact)))
    steps = steps.withColumn("_checked", F.when(
        valid_card, F.concat(but_last(drawn), _luhn(but_last(drawn)))).otherwise(drawn))
    # Put the digits back between the entity's own punctuation.
    ahead = lambda i: F.length(digits(F.substring(entity, start + 1, F.greatest(F.lit(0), i - start))))
    spelled = F.array_join(F.transform(F.split(entity, ""), lambda c, i: F.when(
        (i >= start) & c.rlike(r"\d"), F.substring(checked, start + ahead(i) + 1, F.lit(1))).otherwise(c)), "")
    byte = lambda n: (F.conv(F.substring(digest, 5 * n + 1, 4), 16, 10).cast("int") % 254 + 1).cast("string")
    domain = F.concat(F.lit("m"), F.substring(F.sha2(F.concat(F.lit(key), F.lower(F.substring_index(entity, "@", -1))), 256), 1, 6))
    found = (F.when(kind == "ip", F.concat_ws(".", *(byte(n) for n in range(4))))
              .when(kind == "email", F.concat(F.substring_index(drawn, "@", 1), F.lit("@"), domain, F.lit(".example.com")))
              .when(numbers, spelled)
              .when(kind == "name", F.coalesce(_known_name(entity, key), drawn)).otherwise(drawn))
    return steps.select(*table.columns, found.alias("surrogate"))


def _same(kind: Column, text: Column) -> Column:
    """What must differ between distinct entities: digits, or the text in lower case."""
    own = F.substring(text, kept_letters(kind, text) + 1, F.length(text))
    return F.when(kind.isin("phone", "card", "ssn"), F.regexp_replace(own, r"\D", "")).otherwise(F.lower(text))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """``entity, type, surrogate`` for the distinct rows of ``entities(entity, type)``.

    People come as the parts of their names, of type ``name``.
    An entity draws again while its stand-in is that of another entity, or is
    itself an entity of the corpus.  After a few draws the stand-ins get longer,
    so short names find a free one too.
    """
    kind = F.col("type")
    table = stage(entities.select("entity", "type").distinct()
                          .withColumn("same", _same(kind, F.col("entity"))).withColumn("attempt", F.lit(0)), "entities")
    known = table.select(F.col("type").alias("t"), F.col("same").alias("s")).distinct()
    settled = None
    while True:
        drawn = stage(with_surrogates(table, key).withColumn("taken", _same(kind, F.col("surrogate"))), "drawn")
        owners = drawn.select("type", "taken", F.col("same").alias("owner"), F.lit(0).alias("turn"))
        if settled is not None:
            owners = owners.withColumn("turn", F.lit(1)).union(
                settled.select("type", "taken", F.col("same").alias("owner"), F.lit(0).alias("turn")))
        owners = owners.groupBy("type", "taken").agg(F.min(F.struct("turn", "owner"))["owner"].alias("owner"))
        checked = drawn.join(owners, ["type", "taken"]).join(
            known, (F.col("type") == F.col("t")) & (F.col("taken") == F.col("s")), "left")
        # Common names swap among themselves, and others keep clear of them.
        common = lambda column: (kind == "name") & F.col(column).isin(*next_names(key))
        free = (F.col("owner") == F.col("same")) & F.col("s").isNull() & ~common("taken")
        checked = stage(checked.withColumn("free", common("same") | free)
                               .select("entity", "type", "same", "attempt", "surrogate", "taken", "free"), "checked")
        fine = checked.where("free").drop("free")
        settled = fine if settled is None else settled.union(fine)
        table = checked.where("not free").select("entity", "type", "same", (F.col("attempt") + 1).alias("attempt"))
        if table.isEmpty():
            return settled.select("entity", "type", "surrogate")


def _renamed(text: Column, word: str, names: Column) -> Column:
    """``text`` with every match of ``word`` replaced that ``names`` has in lower case."""
    def new(found: Column) -> Column:
        name = F.try_element_at(names, F.lower(found))
        return F.coalesce(F.when(_in_capitals(found), F.upper(name)).otherwise(name), found, F.lit(""))
    return F.array_join(F.flatten(F.zip_with(
        F.split(text, word, -1), F.regexp_extract_all(text, F.lit(word), F.lit(0)),
        lambda between, found: F.array(between, new(found)))), "")


def entity_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entity, surrogate, names`` for all distinct strings of ``entities(entity)``;
    ``names`` maps the parts of a person's name, in lower case, to new ones and is
    null for others."""
    typed = stage(entities.distinct().withColumn("type", entity_type(F.col("entity"))), "typed")
    title = kept_letters(F.col("type"), F.col("entity"))
    people = typed.where("type = 'person'").select(
        "entity", F.substring("entity", F.lit(1), title).alias("title"),
        F.substring("entity", title + 1, F.length("entity")).alias("name"))
    parts = people.select("entity", "title", "name", F.explode(F.array_distinct(
        F.regexp_extract_all("name", F.lit(NAME_WORD), F.lit(0)))).alias("part"))
    part = F.col("part")
    usual = F.when(_in_capitals(part), F.concat(F.substring(part, 1, 1), F.lower(F.substring(part, 2, 1 << 30)))).otherwise(part)
    table = surrogate_table(typed.where("type != 'person'").union(parts.select(usual, F.lit("name").alias("type"))), key)
    # Spellings that differ in capitals share one new name.
    new = table.where("type = 'name'").groupBy(F.lower("entity").alias("part")).agg(F.max("surrogate").alias("surrogate"))
    renamed = parts.withColumn("part", F.lower("part")).distinct().join(new, "part").groupBy("entity", "title", "name").agg(
        F.map_from_entries(F.collect_list(F.struct("part", "surrogate"))).alias("names"))
    return table.where("type != 'name'").select("entity", "surrogate", F.lit(None).cast("map<string,string>").alias("names")).union(
        renamed.select("entity", F.concat("title", _renamed(F.col("name"), NAME_WORD, F.col("names"))), "names"))


def replace_entities(docs: DataFrame, key: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace the personal data in every text; adds ``entities``, how many there were.

    ``key`` decides the stand-ins: with another key they cannot be matched up.
    Once a text has a person's name, its parts are replaced wherever they stand alone
    in that text, also where such a word means something else.  These later mentions
    are not counted in ``entities``.

    Not detected are names without a title, a common first name or words that
    introduce them, postal addresses, and phone numbers without a country code that
    are not grouped as in North America, France or Germany.
    All rows and other columns stay.  Null texts stay null, and texts without
    personal data are unchanged.
    """
    names = [c for c in docs.columns if c != "entities"]
    row = F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("hash"))
    found = stage(docs.where(F.col(text).rlike(ANY)).select(
        row.alias("doc"), F.posexplode(F.regexp_extract_all(F.col(text), F.lit(ANY), F.lit(0))).alias("at", "entity"))
        .distinct(), "found")
    table = entity_surrogates(found.select("entity"), key)
    by_text = stage(found.join(table, "entity").groupBy("doc").agg(
        F.array_sort(F.collect_list(F.struct("at", "surrogate"))).alias("found"),
        F.array_distinct(F.flatten(F.collect_list(F.map_entries("names")))).alias("names")), "replacements")
    # The same join for few and for many entities: every text is shuffled once.
    joined = docs.select(*names, row.alias("_doc")).join(by_text.select(
        F.col("doc").alias("_doc"), F.col("found.surrogate").alias("_new"),
        F.when(F.size("names") > 0, F.map_from_entries("names")).alias("_names")).hint("merge"), "_doc", "left")
    alone = rf"(?<![\p{{L}}\p{{M}}'’]){PART}"
    between = F.split(F.col(text), ANY, -1)
    between = F.when(F.col("_names").isNull(), between).otherwise(
        F.transform(between, lambda part: _renamed(part, alone, F.col("_names"))))
    filled = F.array_join(F.flatten(F.zip_with(between, "_new", lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    return joined.withColumn(text, F.when(F.col("_new").isNull(), F.col(text)).otherwise(filled)).select(
        *names, F.when(F.col("_new").isNull(), 0).otherwise(F.size("_new")).cast("int").alias("entities"))
