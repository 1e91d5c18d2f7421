"""Replacing personal data by invented values of the same kind.

E-mail and IP addresses, phone, card and social security numbers, access keys,
passwords and names after a title each get a surrogate of the same format; names
keep their gender and script.  A secret key decides the surrogate, so an entity
has the same one in every document, and nobody without the key can trace it back.
Surrogates that two entities would share, or that a real entity in the corpus
already has, are drawn again until all are distinct.

Texts are taken apart in one pass, before anything is written: the work folder
holds what stands between the entities, and of each entity only its format and a
keyed digest.  The key itself is a value that tasks read, not a part of the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.sources.workspace import written

MEN_TITLES = r"(?:Mr|Herr|Monsieur|Señor|Sr|г-н)\.? "
WOMEN_TITLES = r"(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|г-жа)\.? "
OTHER_TITLES = r"(?:Dr|Prof|Professor|Доктор|Профессор)\.? "
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_BYTE = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
#: Not the number of a version.
IP = rf"(?<![\d.])(?=\d)(?<!(?i:version|release|\bv)[ .:]{{0,2}}){_BYTE}(?:\.{_BYTE}){{3}}(?!\.?\d)"
#: Global, local and link addresses.
IPV6 = (r"(?<![\w:.])(?i:(?:[23][0-9a-f]{3}|f[cde][0-9a-f]{2})(?:(?::[0-9a-f]{1,4}){7}"
        r"|(?::[0-9a-f]{1,4}){0,6}::(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){0,5})?))(?![\w:])")
#: Numbers of a known length first: a number after them is not theirs.  Others end
#: with the group that brings them to 11 digits, and before an address or a decimal.
_DIGIT = r"\d[ .()-]{0,2}"
_DOTTED = r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
PHONE = (r"\+(?:[17][ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{2}[ .-]?\d{2}|(?:4[57]|65|852)(?:[ .-]?\d{2}){4})(?!\d)"
         rf"|\+\d{{1,3}}[ .-]?\(?\d{{2,4}}\)?(?:(?:[.-]| (?!{_DOTTED}))?\d{{2,4}}){{2}}"
         rf"(?:(?<!{_DIGIT * 10}\d)" r"(?:[.-]| (?!\d+\.\d))?\d{2,4})?(?!\d)")
#: Ten digits without a country code, in the groups of such numbers.
NATIONAL_PHONE = (r"(?<![\w+])\([2-9]\d{2}\) ?\d{3}[ .-]\d{4}(?![\w-])"
                  r"|(?<![\w.+-])[2-9]\d{2}(?:-\d{3}-|\.\d{3}\.)\d{4}(?!\w|[.-]\d)")
SOCIAL_SECURITY = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])"
#: Only with a valid check digit.
CARD = r"(?<!\w)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)"
ACCESS_KEY = r"(?<!\w)(?:AKIA[0-9A-Z]{16}|sk-[\w-]{16,}|gh[opsur]_\w{16,})(?!\w)"
#: What follows a label, in any case and spacing; the first looks back are the cheap ones.
_LABEL = r"(?i:password|api[_-]?key)"
SECRET = (rf"(?<=[=:\s\"'])(?<=[=:]\s{{0,9}}[\"']?)(?:(?<={_LABEL}[\"']?\s{{0,9}}[=:]\s{{0,9}}[\"'])[^\"'\s]+"
          rf"|(?<={_LABEL}[\"']?\s{{0,9}}[=:]\s{{0,9}})[^\"'\s]\S*"
          r"|(?<=(?i:token)[\"']?\s{0,9}[=:]\s{0,9}[\"'])[^\"'\s]+)")
AFTER_LABEL = rf"(?:{_LABEL}|(?i:token))[\"']?\s*[=:]\s*[\"']?$"
TITLE = f"(?:{MEN_TITLES}|{WOMEN_TITLES}|{OTHER_TITLES})"
NAME = rf"(?<!\w){TITLE}\p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?"
#: None begins inside a word but for numbers; seeing that first spares most places the rest.
ENTITY = (r"(?:(?<!\w)|(?=[+\d]))(?:"
          + "|".join([EMAIL, PHONE, NATIONAL_PHONE, SOCIAL_SECURITY, IP, IPV6, CARD, ACCESS_KEY, SECRET, NAME]) + ")")
#: What a surrogate keeps of a number or key: the country code or the issuer's mark.
KEPT = r"^(\+\d{1,3}(?= |\.|-|\()|AKIA|sk-|gh[opsur]_)"

#: Given names by (gender, script), and syllables of surnames by script.
GIVEN_NAMES = {
    ("man", "latin"): "Adam Bruno David Emil Felix Hugo Ivan Jonas Leon Martin Oscar Paul Robert Simon Thomas Victor",
    ("woman", "latin"): "Alice Anna Clara Diana Elena Emma Greta Helen Irene Julia Laura Maria Nina Olivia Sara Vera",
    ("person", "latin"): "Alex Andrea Ariel Charlie Dominique Jamie Jordan Kim Lee Morgan Noel Robin Sam Sasha Taylor",
    ("man", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Максим Олег Павел Роман Степан Фёдор",
    ("woman", "cyrillic"): "Алла Анна Вера Дарья Елена Жанна Инна Ксения Лидия Мария Нина Ольга Раиса Софья",
    ("person", "cyrillic"): "Валя Женя Саша Слава Шура",
}
SYLLABLES = {
    "latin": "ba bel cor da den fal ga har ka lan lor ma mer nor pal ran ros sel ta tor val ven wes zan",
    "cyrillic": "ба вел гор да ден зан ка лан лор ма мер нор пал ран рос сел та тор фал",
}

CYRILLIC = "абвгдежзиклмнопрстуфхцчшэюя"


def _array(words: str) -> Column:
    return F.array(*[F.lit(w) for w in words.split()])


def _digest(key: Column, value: Column) -> Column:
    return F.left(F.sha2(F.concat(key, F.lit("\u001f"), value), 256), F.lit(32))


def _format(value: Column) -> Column:
    """``value`` with ``0`` for its digits and ``a``, ``A`` or ``я`` for its letters;
    the letters of a hexadecimal number become ``h`` or ``H``."""
    def replaced(*classes: tuple[str, str]) -> Column:
        out = value
        for pattern, mark in classes:
            out = F.regexp_replace(out, pattern, mark)
        return out

    return (F.when(value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), replaced(("[a-f]", "h"), ("[A-F]", "H"), ("[0-9]", "0")))
            .otherwise(replaced(("[a-z]", "a"), ("[A-Z]", "A"), ("[0-9]", "0"), (r"\p{IsCyrillic}", "я"),
                                (r"[\p{L}\p{N}&&[^aA0я]]", "a"))))


def _entity(kind: Column, value: Column, key: Column) -> Column:
    """What may be written of an entity: it tells equal ones apart, not what they are."""
    kept = F.when(kind == "code", F.regexp_extract(value, KEPT, 1)).otherwise("")
    rest = F.when(kind == "email", F.regexp_replace(value, r"\.[^.]*$", "")).otherwise(value.substr(F.length(kept) + 1, F.length(value)))
    return F.struct(kind.alias("kind"), kept.alias("kept"), _format(rest).alias("format"), _digest(key, value).alias("digest"))


def _surrogate() -> Column:
    """From the columns ``kind``, ``kept``, ``format``, ``attempt`` and ``seed``."""
    def pick(place: Column | int, of: Column | int) -> Column:
        place, of = (F.lit(x) if isinstance(x, int) else x for x in (place, of))
        return F.pmod(F.xxhash64("seed", place), of.cast("long")).cast("int")

    def scramble(value: Column, from_place: int = 0) -> Column:
        def character(c: Column, i: Column) -> Column:
            i = i + from_place
            return (F.when(c == "0", pick(i, 10).cast("string"))
                    .when(c == "a", F.char(pick(i, 26) + 97)).when(c == "A", F.char(pick(i, 26) + 65))
                    .when(c == "h", F.char(pick(i, 6) + 97)).when(c == "H", F.char(pick(i, 6) + 65))
                    .when(c == "я", F.substring(F.lit(CYRILLIC), pick(i, len(CYRILLIC)) + 1, F.lit(1))).otherwise(c))

        return F.array_join(F.transform(F.split(value, ""), character), "")

    def syllables(script: str, count: Column) -> Column:
        known = _array(SYLLABLES[script])
        return F.array_join(F.transform(F.sequence(F.lit(1), count), lambda i: F.get(known, pick(i, F.size(known)))), "")

    # Names grow with the attempts, so there is always room for more.
    def given_name(gender: str, script: str) -> Column:
        given = _array(GIVEN_NAMES[gender, script])
        more = F.when(F.col("attempt") > 2, syllables(script, F.col("attempt") - 2)).otherwise("")
        return F.concat(F.get(given, pick(0, F.size(given))), more)

    def name(kind: str, script: str) -> Column:
        return F.initcap(syllables(script, F.col("attempt") + 3)) if kind == "surname" else given_name(kind, script)

    kind, shape = F.col("kind"), F.col("format")
    # Values with few or no others of their format grow, so there is always room for more.
    more = F.when(F.col("attempt") > 2, pick(500, F.pow(F.lit(10), F.least("attempt", F.lit(9)))).cast("string")).otherwise("")
    drawn = (F.when(kind == "email", F.concat(scramble(F.substring_index(shape, "@", 1)), more, F.lit("@"),
                                              scramble(F.substring_index(shape, "@", -1), 1000), F.lit(".example")))
             .when(kind == "ip", F.concat_ws(".", *[pick(i, 256).cast("string") for i in range(4)]))
             .when(kind == "ipv6", F.concat_ws(":", F.lit("2001:db8"), *[F.lower(F.hex(pick(i, 65536))) for i in range(6)])))
    for who in ("man", "woman", "person", "surname"):
        drawn = drawn.when(kind == who, F.when(shape.contains("я"), name(who, "cyrillic")).otherwise(name(who, "latin")))
    return drawn.otherwise(F.concat("kept", scramble(shape), more))


def choose_surrogates(entities: DataFrame, key: Column) -> DataFrame:
    """``(kind, digest, surrogate)`` for ``entities`` of ``kind, kept, format, digest``,
    without two entities sharing a surrogate or one having the value of another."""
    open_ = entities.dropDuplicates(["kind", "digest"]).withColumn("attempt", F.lit(0))
    taken = real = entities.select(F.col("digest").alias("drawn")).distinct()
    settled = None
    while True:
        seeded = open_.withColumn("seed", F.sha2(F.concat_ws("\u001f", "kind", "digest", F.col("attempt").cast("string")), 256))
        drawn = seeded.withColumn("surrogate", _surrogate()).drop("seed")
        drawn = written(drawn.withColumn("drawn", _digest(key, F.col("surrogate"))), "surrogates")
        # One entity may keep each surrogate that is neither taken nor real.
        winners = drawn.groupBy("drawn").agg(F.min(F.struct("kind", "digest", "surrogate")).alias("_first"))
        winners = written(winners.join(taken, "drawn", "left_anti").select("drawn", "_first.*"), "surrogates")
        settled = winners if settled is None else settled.unionByName(winners)
        taken = real.unionByName(settled.select("drawn"))
        open_ = (drawn.join(winners, ["kind", "digest"], "left_anti")
                 .select("kind", "kept", "format", "digest", (F.col("attempt") + 1).alias("attempt")))
        if open_.isEmpty():
            return settled.drop("drawn")


def _untitled(found: Column) -> Column:
    """Given name and surname, or only the latter, of a name with its title."""
    return F.split(F.regexp_replace(found, f"^{TITLE}", ""), " ")


def _with_mentions(words: Column) -> Column:
    """The pattern of all entities and of these names where they stand without a title."""
    word = F.concat(F.lit("(?:"), F.array_join(words, "|"), F.lit(r")(?![\p{L}\p{N}_])"))
    return F.concat(F.lit(ENTITY + r"|(?<![\p{L}\p{N}_])"), word, F.lit(f"(?: (?!{EMAIL})"), word, F.lit(")*"))


def take_apart(rows: DataFrame, text: str, key: Column) -> DataFrame:
    """``rows`` with ``_pieces`` in place of ``text``: each holds the text before an
    entity and the entity; the last piece, and a number that turns out to be no
    card, hold text only.  ``_places`` counts the entities."""
    def given_names(titles: str) -> Column:
        titled = F.filter("_found", lambda f: f.rlike(f"^{titles}") & (F.size(_untitled(f)) > 1))
        return F.transform(titled, lambda f: F.get(_untitled(f), F.lit(0)))

    def kind_of_given(word: Column, otherwise: Column) -> Column:
        return F.when(F.array_contains("_men", word), "man").when(F.array_contains("_women", word), "woman").otherwise(otherwise)

    def is_entity(before: Column, found: Column) -> Column:
        number = found.rlike(f"^{CARD}$") & ~F.call_function("luhn_check", F.regexp_replace(found, "[ -]", ""))
        return found.isNotNull() & (~number | F.right(before, F.lit(40)).rlike(AFTER_LABEL))

    def name_pieces(before: Column, found: Column) -> Column:
        title, words = F.regexp_extract(found, f"^{TITLE}", 0), _untitled(found)
        titled = F.when(title.rlike(f"^{MEN_TITLES}"), "man").when(title.rlike(f"^{WOMEN_TITLES}"), "woman")

        def piece(word: Column, i: Column) -> Column:
            surname = F.when(title != "", i == F.size(words) - 1).otherwise(F.array_contains("_surnames", word))
            kind = F.when(surname, "surname").otherwise(F.coalesce(titled, kind_of_given(word, F.lit("person"))))
            return F.struct(F.when(i == 0, F.concat(before, title)).otherwise(" ").alias("before"),
                            _entity(kind, word, F.col("_key")).alias("entity"))

        return F.transform(words, piece)

    def pieces(before: Column, found: Column) -> Column:
        kind = (F.when(found.rlike(f"^{EMAIL}$"), "email").when(found.rlike(f"^{IP}$"), "ip")
                .when(found.rlike(f"^{IPV6}$"), "ipv6").otherwise("code"))
        one = F.array(F.struct(before.alias("before"), _entity(kind, found, F.col("_key")).alias("entity")))
        is_name = found.rlike(f"^{TITLE}") | F.array_contains("_names", F.substring_index(found, " ", 1))
        plain = F.array(F.struct(F.concat(before, F.coalesce(found, F.lit(""))).alias("before"), F.lit(None).alias("entity")))
        return F.when(~is_entity(before, found), plain).when(is_name, name_pieces(before, found)).otherwise(one)

    rows = rows.withColumn("_key", key).withColumn("_found", F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)))
    titled = F.filter("_found", lambda f: f.rlike(f"^{TITLE}"))
    rows = rows.withColumns({
        "_names": F.array_distinct(F.flatten(F.transform(titled, _untitled))),
        "_surnames": F.transform(titled, lambda f: F.element_at(_untitled(f), -1)),
        "_men": given_names(MEN_TITLES), "_women": given_names(WOMEN_TITLES)})
    named = F.size("_names") > 0
    rows = rows.withColumn("_pattern", F.when(named, _with_mentions(F.col("_names"))).otherwise(ENTITY))
    rows = rows.withColumn("_found", F.when(named, F.regexp_extract_all(text, "_pattern", F.lit(0))).otherwise(F.col("_found")))
    between = F.when(F.size("_found") > 0, F.split(text, F.col("_pattern"), -1)).otherwise(F.array(text))
    rows = rows.withColumn("_between", between)
    rows = rows.withColumn("_pieces", F.when(F.col(text).isNotNull(), F.flatten(F.zip_with("_between", "_found", pieces))))
    # A name of two words is one place.
    places = F.size(F.filter(F.zip_with("_between", "_found", is_entity), lambda x: x))
    return rows.withColumn("_places", F.when(F.col(text).isNotNull(), places).otherwise(0)).drop(
        text, "_key", "_found", "_names", "_surnames", "_men", "_women", "_pattern", "_between")


def replace_personal_data(docs: DataFrame, text: str, secret: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and the number of places replaced
    in ``n_replaced``, a column it replaces if there is one.

    Null and empty texts stay as they are, with 0 places; repeated rows stay
    repeated.  A name found with its title is also replaced where the same text
    has it, or one of its words, without.  Texts are searched once; only
    those that hold personal data are shuffled.
    """
    # Read by a subquery, the key stays out of plans and event logs.
    key = docs.sparkSession.createDataFrame([(secret,)], "key string").scalar()
    names = [c for c in docs.columns if c != "n_replaced"]
    rows = docs.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(names)])
    value = f"c{names.index(text)}"
    rows = written(take_apart(rows, value, key), "surrogates")
    marked = rows.where("_places > 0").withColumn(
        "_set", F.array_sort(F.array_distinct(F.filter("_pieces.entity", lambda e: e.isNotNull()))))

    sets = written(marked.select("_set").distinct(), "surrogates")
    surrogates = choose_surrogates(sets.select(F.inline("_set")).distinct(), key)
    # As many entries as one text has entities.
    maps = (sets.select("_set", F.explode("_set").alias("entity")).select("_set", "entity.kind", "entity.digest")
            .join(surrogates, ["kind", "digest"]).groupBy("_set")
            .agg(F.map_from_entries(F.collect_list(F.struct(F.struct("kind", "digest"), "surrogate"))).alias("_map")))

    def filled(piece: Column) -> Column:
        entity = piece["entity"]
        known = F.try_element_at("_map", F.struct(entity["kind"].alias("kind"), entity["digest"].alias("digest")))
        return F.concat(piece["before"], F.when(entity.isNull(), "").otherwise(known))

    changed = marked.join(maps, "_set").withColumn(value, F.array_join(F.transform("_pieces", filled), ""))
    same = rows.where("_places = 0").withColumn(value, F.array_join("_pieces.before", ""))
    columns = [*[F.col(f"c{i}").alias(c) for i, c in enumerate(names)], F.col("_places").alias("n_replaced")]
    return changed.select(*columns).unionByName(same.select(*columns))
