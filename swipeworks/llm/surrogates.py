"""Replacing personal data by surrogates, with Spark's own functions only.

Detected entities are reduced to a canonical form, so that one phone number
in two notations stays one number.  A keyed hash gives every form a
surrogate of its own type.  Surrogates that meet each other or a value found
in the documents are drawn again, so different entities stay different and
equal ones equal across all documents.  The surrogate then takes the notation
of the text it replaces.

A surname has one surrogate wherever it stands, so "Herr Hans Schmidt" and a
later "Herr Schmidt" stay one person.  Given names are drawn within a surname.
Their gender follows from the title, then from the given name, then from other
mentions of the full name; without any of these the surrogate is a man's name.
Names are found behind a title or by a common given name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipeworks.session import store

# Titles and common given names that start a person's name, and the gender they tell.
TITLES = {
    "female": ["Mrs", "Ms", "Miss", "Mme", "Mlle", "Madame", "Frau", "Señora", "Sra", "госпожа"],
    "male": ["Mr", "Monsieur", "Herr", "Señor", "Sr", "господин"],
    "either": ["Dr", "Prof", "Professor"],
}
COMMON_NAMES = {
    "female": """Alice Amanda Andrea Angela Anna Anne Barbara Camille Carla Carmen Catherine Charlotte Chloé Christine Claire Clara Deborah
        Elena Elisabeth Elizabeth Emily Emma Eva Greta Hannah Helen Inés Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda
        Lisa Lucía María Maria Marie Martha Mary Michelle Monika Nancy Nathalie Olivia Patricia Petra Pilar Rachel Rebecca Sabine Sandra
        Sarah Sofía Sophie Susan Ursula Анна Вера Дарья Елена Ирина Мария Наталья Ольга Светлана Татьяна""".split(),
    "male": """Alejandro Alexander Andreas Andrew Anthony Antonio Brian Carlos Charles Christian Christopher Daniel David Diego Edward
        Fernando François Frank George Hans Henri Jacques James Javier Jean John Jorge Joseph José Juan Jürgen Karl Kevin Klaus Luis
        Manuel Matthew Michael Michel Miguel Nicolas Pablo Patrick Paul Pedro Peter Philippe Pierre Richard Robert Stefan Stephen Steven
        Thomas Uwe William Wolfgang Алексей Андрей Борис Дмитрий Иван Михаил Николай Павел Сергей""".split(),
}
TITLE = rf"(?:{'|'.join(t for of_gender in TITLES.values() for t in of_gender)})\.? "
COMMON = rf"(?:{'|'.join(n for of_gender in COMMON_NAMES.values() for n in of_gender)})"
CAPITAL_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{L}+(?:-\p{Lu}\p{L}+)*+"

# Java patterns by type, tried in this order at each place.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?![.])[\p{L}\p{N}.-]*\.\p{L}{2,}",
    "ip": r"(?=[0-9])(?<![\p{N}.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\p{N}]|\.\p{N})",
    "secret": r"(?=[0-9A-Fa-f]{32})(?<![\p{L}\p{N}])(?=[0-9]*[A-Fa-f])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{32,}(?![\p{L}\p{N}])",
    "card": r"(?=[0-9]{4})(?<![\p{L}\p{N}.+-])(?:\d{4}[ -]){3}\d{4}(?![\p{L}\p{N}])|(?=[0-9]{15})(?<![\p{L}\p{N}.+-])\d{15,16}(?![\p{L}\p{N}])",
    "iban": r"(?=[A-Z]{2}[0-9])(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "ssn": r"(?=[0-9]{3}-)(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])",
    "phone": r"(?=[+])(?<![\p{L}\p{N}+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?![\p{L}\p{N}])"
             r"|(?=[(0-9])(?<![\p{L}\p{N}+])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\p{L}\p{N}])",
    "name": rf"(?=[\p{{Lu}}г])(?<![\p{{L}}\p{{N}}])(?:(?:{TITLE})++{CAPITAL_WORD}(?: {CAPITAL_WORD})?|{COMMON} {CAPITAL_WORD})",
}
# Draws of a surrogate before a type counts as having no free values left.
MOST_ATTEMPTS = 12
# Every text with an entity holds one of these, and they are quickly ruled out.
SIGNS = [r"[0-9@]", rf"(?=[\p{{Lu}}г])(?:{TITLE}|{COMMON} )\p{{Lu}}"]
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

GIVEN = {
    ("latin", "female"): ["Anna", "Clara", "Elena", "Julia", "Laura", "Maria", "Nina", "Sofia"],
    ("latin", "male"): ["Adam", "Daniel", "Felix", "Jonas", "Leon", "Martin", "Oscar", "Simon"],
    ("cyrillic", "female"): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"],
    ("cyrillic", "male"): ["Антон", "Борис", "Денис", "Иван", "Максим", "Никита", "Олег", "Павел"],
}
SYLLABLES = {
    "latin": ["ba", "den", "fi", "gar", "ho", "kel", "lu", "mar", "ne", "pol", "ri", "san", "to", "vel", "wi", "zan"],
    "cyrillic": ["ба", "вел", "га", "ден", "жи", "зор", "ка", "лин", "ме", "нор", "па", "рос", "си", "тар", "фе", "чер"],
}


# Start of the kind that the given names of one surname share.
FAMILY = "given name of "


def entity_type(text: Column) -> Column:
    """The type of a detected entity."""
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(text.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def digits(text: Column) -> Column:
    return F.regexp_replace(text, r"[^0-9]", "")


def canonical(kind: Column, text: Column) -> Column:
    """What equal entities share in any notation."""
    return (F.when(kind.isin("email", "secret"), F.lower(text)).when(kind.isin("card", "ssn"), digits(text))
            # A number with the country code 1 is the same without it.
            .when(kind == "phone", F.regexp_replace(digits(text), r"^1(?=\d{10}$)", ""))
            .when(kind == "iban", F.regexp_replace(text, " ", ""))
            .when(kind == "name", F.regexp_extract(text, r"\S+$", 0)).otherwise(text))


def given_name(kind: Column, text: Column) -> Column:
    """The given name in a person's name, or null."""
    return F.when(kind == "name", F.nullif(F.regexp_extract(text, rf"^(?:{TITLE})*+(\S+) ", 1), F.lit("")))


def is_female(text: Column, given: Column) -> Column:
    """What the title or else a common given name tells, or null."""
    title = F.regexp_extract(text, r"^[^\s.]+", 0)
    return (F.when(title.isin(TITLES["female"]), True).when(title.isin(TITLES["male"]), False)
            .when(given.isin(COMMON_NAMES["female"]), True).when(given.isin(COMMON_NAMES["male"]), False))


def number(seed: Column, at: int, below: int) -> Column:
    """A number from 0 up to ``below`` out of a hexadecimal hash."""
    return F.conv(F.substring(seed, at, 7), 16, 10).cast("bigint") % below


def digit_string(seed: Column, length: Column) -> Column:
    """``length`` digits out of a hash, repeated for long numbers."""
    return F.substring(F.translate(F.concat(seed, F.reverse(seed)), "abcdef", "274951"), F.lit(1), length)


def with_check_digit(number_: Column) -> Column:
    """Append the digit that makes a card number valid."""
    places = F.transform(F.split(F.reverse(number_), ""), lambda x, i: F.when(
        i % 2 == 0, x.cast("int") * 2 - F.when(x.cast("int") > 4, 9).otherwise(0)).otherwise(x.cast("int")))
    total = F.aggregate(places, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0)))
    return F.concat(number_, ((F.lit(10) - total % 10) % 10).cast("string"))


def pick(choices: list[str], seed: Column, at: int) -> Column:
    return F.element_at(F.array(*map(F.lit, choices)), (number(seed, at, len(choices)) + 1).cast("int"))


def surname(script: str, seed: Column, attempt: int) -> Column:
    """Four syllables, and one more with every further attempt, so that free names never run out."""
    more = [pick(SYLLABLES[script], F.sha2(F.concat(seed, F.lit(str(i))), 256), 1) for i in range(attempt)]
    return F.initcap(F.concat(*[pick(SYLLABLES[script], seed, at) for at in (9, 17, 25, 33)], *more))


def draw(kind: Column, form: Column, female: Column, key: str, attempt: int) -> Column:
    """The surrogate of a canonical form, in canonical form."""
    seed = F.sha2(F.concat_ws("\x00", F.lit(key), kind, form, F.lit(str(attempt))), 256)
    size = F.length(form)
    cyrillic = form.rlike(r"\p{IsCyrillic}")
    # Large families get double names.
    given = lambda script, gender: F.concat_ws("-", *[pick(GIVEN[script, gender], seed, 1 + 4 * i) for i in range(attempt + 1)])
    of_gender = lambda script: F.when(female, given(script, "female")).otherwise(given(script, "male"))
    # Numbers with 555 after the area code and addresses in 10.0.0.0/8 belong to nobody.
    phone = F.concat(F.substring(form, F.lit(1), F.greatest(size - 10, F.lit(0))),
                     F.when(size >= 10, F.concat((number(seed, 1, 800) + 200).cast("string"), F.lit("555"),
                                                 digit_string(F.substring(seed, 9, 40), F.lit(4))))
                     .otherwise(digit_string(seed, size)))
    return (F.when(kind == "email", F.concat(F.lower(surname("latin", seed, attempt)), F.lit("."), number(seed, 41, 10000).cast("string"),
                                             F.lit("@mail"), number(seed, 49, 100).cast("string"), F.lit(".example.net")))
            .when(kind == "ip", F.concat_ws(".", F.lit("10"), *[number(seed, at, 256).cast("string") for at in (1, 9, 17)]))
            .when(kind == "secret", F.substring(F.concat(seed, F.sha2(seed, 256), F.repeat(seed, 64)), F.lit(1), size))
            .when(kind == "card", with_check_digit(F.concat(F.substring(form, 1, 1), digit_string(seed, size - 2))))
            .when(kind == "iban", F.concat(F.substring(form, 1, 2), digit_string(seed, size - 2)))
            .when(kind == "phone", phone)
            .when(kind == "name", F.when(cyrillic, surname("cyrillic", seed, attempt)).otherwise(surname("latin", seed, attempt)))
            .when(kind.startswith(FAMILY), F.when(cyrillic, of_gender("cyrillic")).otherwise(of_gender("latin")))
            .otherwise(digit_string(seed, size)))


def in_notation(kind: Column, text: Column, form: Column) -> Column:
    """Write a surrogate the way the original was written."""
    # Digits fill the original's places; a country code that the form leaves out is kept.
    before = F.greatest(F.length(digits(text)) - F.length(form), F.lit(0))
    source = F.concat(F.substring(digits(text), F.lit(1), before), form)
    spread = F.aggregate(
        F.split(text, ""), F.struct(F.lit("").alias("done"), F.lit(1).alias("next")),
        lambda a, x: F.struct(
            F.concat(a["done"], F.when(x.rlike("[0-9]"), F.substring(source, a["next"], F.lit(1))).otherwise(x)).alias("done"),
            (a["next"] + F.when(x.rlike("[0-9]"), 1).otherwise(0)).alias("next")), lambda a: a["done"])
    return (F.when(kind.isin("card", "ssn", "phone"), spread)
            .when(kind == "iban", F.when(text.contains(" "), F.trim(F.regexp_replace(form, "(.{4})", "$1 "))).otherwise(form))
            .when(kind == "name", F.concat(F.regexp_extract(text, rf"^(?:{TITLE})*+", 0), form))
            .when(kind.isin("email", "secret") & (text == F.upper(text)), F.upper(form)).otherwise(form))


def exchange(open_: DataFrame, key: str) -> DataFrame:
    """Let forms of equal kind and length trade places: each takes the original of the next in a keyed order."""
    order = Window.partitionBy("kind", F.length("form")).orderBy(F.sha2(F.concat(F.lit(key), F.col("form")), 256))
    first = F.first("form").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return open_.withColumn("drawn", F.coalesce(F.lead("form").over(order), first))


def assign(forms: DataFrame, key: str, most_attempts: int = MOST_ATTEMPTS) -> DataFrame:
    """Give every ``kind, form, female`` row a surrogate that no other row and no original has.

    Short numbers can run out of free values.  Those still without one after
    ``most_attempts`` draws exchange their originals, so that they stay different.
    """
    columns = ["kind", "form", "female", "drawn"]
    taken = forms.select("kind", F.col("form").alias("drawn"), F.lit(True).alias("original")).distinct()
    open_, done, attempt = forms, [], 0
    while True:
        new = open_.withColumn("drawn", draw(F.col("kind"), F.col("form"), F.col("female"), key, attempt))
        first = Window.partitionBy("kind", "drawn").orderBy("form", "female")
        new = store(new.join(taken, ["kind", "drawn"], "left").withColumn(
            "free", F.col("original").isNull() & (F.row_number().over(first) == 1)).drop("original"), "surrogates")
        done.append(new.where("free").drop("free"))
        open_ = new.where("NOT free").drop("free", "drawn")
        if open_.isEmpty():
            return reduce(DataFrame.union, [x.select(columns) for x in done])
        taken = taken.union(done[-1].select("kind", "drawn", F.lit(True)))
        attempt += 1
        if attempt == most_attempts:
            done.append(exchange(open_, key))
            return reduce(DataFrame.union, [x.select(columns) for x in done])


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """Replace all personal data in ``text`` and add ``n_replaced``, replacing a column of that name.

    Nothing but the detected entities changes.  Null texts stay null, with 0
    replaced.  The same key gives the same surrogates for the same documents.
    """
    docs = docs.drop("n_replaced", "_found", "_new")
    text = F.col("text")
    has_any = F.coalesce((text.rlike(SIGNS[0]) | text.rlike(SIGNS[1])) & text.rlike(ANY), F.lit(False))
    clean = docs.where(~has_any)
    marked = store(docs.where(has_any).withColumn("_found", F.regexp_extract_all(text, F.lit(f"({ANY})"), F.lit(1))),
                   "marked")

    # Documents with the same entities share one list, and copies cost nothing more.
    lists = store(marked.groupBy("_found").agg(F.count("*").alias("n")).select("_found"), "entity-lists")
    entities = lists.select(F.explode("_found").alias("text")).distinct().withColumn("kind", entity_type(F.col("text")))
    given = given_name(F.col("kind"), F.col("text"))
    entities = entities.select("text", "kind", canonical(F.col("kind"), F.col("text")).alias("form"), given.alias("given"),
                               is_female(F.col("text"), given).alias("female"))
    mentions = Window.partitionBy("kind", "form", "given")
    entities = store(entities.withColumn("female", F.coalesce("female", F.max("female").over(mentions), F.lit(False)))
                     .withColumn("family", F.when(F.col("given").isNotNull(), F.concat(F.lit(FAMILY), "form"))), "entities")
    forms = entities.select("kind", "form", F.lit(False).alias("female")).distinct()
    people = entities.where("given IS NOT NULL").select(F.col("family").alias("kind"), F.col("given").alias("form"), "female").distinct()
    given_names = assign(people, key).select(
        F.col("kind").alias("family"), F.col("form").alias("given"), "female", F.concat("drawn", F.lit(" ")).alias("new_given"))
    chosen = (entities.join(assign(forms, key).drop("female"), ["kind", "form"])
              .join(given_names, ["family", "given", "female"], "left")
              .withColumn("drawn", F.concat(F.coalesce("new_given", F.lit("")), "drawn"))
              .select(F.col("text").alias("entity"), in_notation(F.col("kind"), F.col("text"), F.col("drawn")).alias("new")))
    placed = lists.select("_found", F.posexplode("_found").alias("place", "entity")).join(chosen, "entity")
    news = placed.groupBy("_found").agg(F.array_sort(F.collect_list(F.struct("place", "new"))).alias("_new"))
    between = F.split(text, ANY, -1)
    rebuilt = F.array_join(F.transform(between, lambda x, i: F.concat(
        x, F.coalesce(F.get(F.col("_new.new"), i), F.lit("")))), "")
    done = marked.join(news, "_found").withColumn("n_replaced", F.size("_found")).withColumn("text", rebuilt)
    columns = [*docs.columns, "n_replaced"]
    return clean.withColumn("n_replaced", F.lit(0)).select(columns).union(done.select(columns))
