"""Personal data replaced by surrogates of the same type, gender, script and format.

Detected entities are collected once each. A keyed hash gives every entity its surrogate, so the
same entity gets the same one in all documents. Surrogates that clash, with each other or with an
entity in the texts, are drawn again until all are distinct. Texts are then put together from the
parts between entities and the surrogates. All steps are built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.storage import new_work_dir, write_table

EMAIL = r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.])"
#: Phone numbers with a country code, and in national formats: North American, with a leading 0,
#: Russian and Spanish.
PHONE = "(?:" + "|".join([
    r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}",
    r"\+\d{1,3}[ .-]?(?:\(0\) ?)?\d(?:[ .-]?\d{2}){4}",
    r"(?<![\w.,+-])(?=[(\d])(?:" + "|".join([
        r"(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        r"\(0\d{1,4}\) ?\d{3,8}(?:[ -]\d{2,4}){0,2}",
        r"0[1-9](?:(?: \d{2}){4}|(?:\.\d{2}){4}|(?:-\d{2}){4}|\d{8})",
        r"0\d{2,4}[ -]\d{3,4}[ -]\d{3,4}",
        r"0\d{1,4}[ /.-]\d{5,8}",
        r"0[1-9]\d{8,10}",
        r"8[ -]?\(?\d{3}\)?[ -]?\d{3}[ -]?\d{2}[ -]?\d{2}",
        r"[6-9]\d{2}(?: \d{2}){3}|9\d \d{3} \d{2} \d{2}",
    ]) + ")",
]) + r")(?!\d)"
#: Card numbers: any 16 digits in fours, and 13 to 19 digits if their check digit is right.
FOURS = r"\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}(?:[ -]\d{3})?"
CARD = rf"(?<![\dA-Za-z])(?:{FOURS}|\d{{4}}[ -]?\d{{6}}[ -]?\d{{4,5}}|\d{{13,19}})(?![\dA-Za-z])"
ACCESS_KEY = r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])"
#: A secret reaches to its closing quote or white space, without punctuation after it. Marks that
#: only fill a place, such as a row of stars, are none.
LABEL = r"(?:password|token|secret|api_key) ?[=:] ?"
FILLED = r"(?=(?:[._=*-]*+[^\s\"'._=*-]){6})"
SECRET = (rf"(?<=[=: \"'])(?:(?<={LABEL}')(?=[^\s']{{12}}){FILLED}[^\s']+(?<![.,;:!?)\]}}])"
          rf"|(?<={LABEL}\"?)(?=[^\s\"'][^\s\"]{{11}}){FILLED}[^\s\"]+(?<![.,;:!?)\]}}]))")
MAN, WOMAN = r"(?<=\b(?:Mr|Herr|Sr|M)\.? )", r"(?<=\b(?:Mrs|Ms|Frau|Sra|Mme)\.? )"
NAME = r"\p{Lu}\p{Ll}{1,30} \p{Lu}\p{Ll}{1,30}"
RUSSIAN_MAN, RUSSIAN_WOMAN = r"(?<=\bгосподин )", r"(?<=\bгоспожа )"

ENTITY = "|".join([SECRET, EMAIL, ACCESS_KEY, ADDRESS, CARD, PHONE, f"(?<= )(?:{MAN}|{WOMAN}|{RUSSIAN_MAN}|{RUSSIAN_WOMAN}){NAME}"])

#: Surrogate names by gender and script; gender follows the form of address.
GIVEN = {
    ("m", "latin"): ["Adrian", "Bruno", "Conrad", "Dennis", "Emil", "Felix", "Gerard", "Hugo", "Ivan", "Jonas"],
    ("f", "latin"): ["Agnes", "Bianca", "Clara", "Dora", "Elena", "Flora", "Greta", "Helena", "Irma", "Judith"],
    ("m", "cyrillic"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Захар", "Игорь"],
    ("f", "cyrillic"): ["Алла", "Вера", "Галина", "Дарья", "Елена", "Жанна", "Зоя", "Ирина"],
}
STEMS = {"latin": ["Al", "Bren", "Cor", "Dal", "Fen", "Hart", "Kel", "Lind", "Mor", "Nor", "Pem", "Ros", "Sel", "Tor", "Wen"],
         "cyrillic": ["Бел", "Вол", "Гор", "Зим", "Кол", "Лес", "Мор", "Нов", "Пол", "Сол"]}
ENDINGS = {"latin": ["berg", "by", "den", "field", "holm", "ley", "man", "ner", "ridge", "sen", "ton", "wick"],
           "cyrillic": ["анко", "енко", "ских", "ых", "юк"]}


def _pick(values: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (F.pmod(number, F.lit(len(values))) + 1).cast("int"))


def _same_format(text: Column, key: Column, stays: str = "[^0-9A-Za-z]") -> Column:
    """Digits become digits and letters letters of the same case, drawn by key.

    Of other characters, those that match ``stays`` stay, and the rest become small letters.
    """
    digits, lower, upper = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    hexadecimal = text.rlike("^[0-9a-f]+$")

    def draw(i: Column) -> Column:
        letter, number = F.substring(text, i, F.lit(1)), F.xxhash64(key, i)
        of = lambda kind: F.substring(F.lit(kind), (F.pmod(number, F.lit(len(kind))) + 1).cast("int"), F.lit(1))
        return (F.when(letter.rlike("[0-9]"), of(digits)).when(letter.rlike("[a-z]"), F.when(hexadecimal, of(lower[:6])).otherwise(of(lower)))
                .when(letter.rlike("[A-Z]"), of(upper)).when(letter.rlike(stays), letter).otherwise(of(lower)))

    drawn = F.transform(F.sequence(F.lit(1), F.length(text)), draw)
    return F.when(F.length(text) > 0, F.array_join(drawn, "")).otherwise(text)


def _with_check_digit(card: Column) -> Column:
    """A card number whose last digit is replaced by the one that its check sum needs."""
    digits = F.regexp_replace(card, "[^0-9]", "")
    doubled = lambda d: d * 2 - F.when(d > 4, 9).otherwise(0)
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits) - 1), F.lit(0),
        lambda total, i: total + F.when((F.length(digits) - i) % 2 == 1, doubled(F.substring(digits, i, F.lit(1)).cast("int")))
        .otherwise(F.substring(digits, i, F.lit(1)).cast("int")),
    )
    return F.concat(F.substring(card, F.lit(1), F.length(card) - 1), F.pmod(-total, F.lit(10)).cast("string"))


def _surrogate(entity: Column, address: Column, key: Column) -> Column:
    """The surrogate that ``key`` draws for an entity; ``address`` is its gender, if it is a name."""
    octets = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (F.pmod(F.xxhash64(key, i), F.lit(254)) + 1).cast("string")), ".")
    local, domain = F.substring_index(entity, "@", 1), F.substring_index(entity, "@", -1)
    last = F.substring_index(domain, ".", -1)
    ending = F.concat(F.lit("."), F.when(last.rlike("^[A-Za-z]{2,10}$"), last).otherwise(_same_format(last, key)))
    host = F.expr("substring(substring_index(entity, '@', -1), 1, length(substring_index(entity, '@', -1)) - length(substring_index(entity, '.', -1)) - 1)")
    email = F.concat(_same_format(local, key), F.lit("@"), _same_format(host, F.xxhash64(key)), ending)
    code = r"^(?:\+\d{1,3}|\(?0|8(?=\D?\(?\d{3}\D?\d{3}\D?\d{2}\D?\d{2}$))"
    phone = F.concat(F.regexp_extract(entity, code, 0), _same_format(F.regexp_replace(entity, code, ""), key))
    cyrillic = entity.rlike(r"\p{IsCyrillic}")

    def name(script: str) -> Column:
        given = F.when(address == "f", _pick(GIVEN["f", script], F.xxhash64(key))).otherwise(_pick(GIVEN["m", script], F.xxhash64(key)))
        family = F.concat(_pick(STEMS[script], F.xxhash64(key, F.lit(1))), _pick(ENDINGS[script], F.xxhash64(key, F.lit(2))))
        return F.concat(given, F.lit(" "), family)

    key_id = F.concat(F.lit("AKIA"), _same_format(F.substring(entity, 5, 100), key))
    return (F.when(entity.rlike(f"^{EMAIL}$"), email).when(entity.rlike(rf"^{ADDRESS}$"), octets).when(entity.rlike(f"^{PHONE}$"), phone)
            .when(address.isNotNull(), F.when(cyrillic, name("cyrillic")).otherwise(name("latin")))
            .when(entity.rlike(f"^{CARD}$"), _with_check_digit(_same_format(entity, key)))
            .when(entity.rlike("^AKIA[A-Z0-9]{16}$"), key_id).otherwise(_same_format(entity, key, "[._=*-]")))


def _wider(entity: Column, address: Column, surrogate: Column, draw: int) -> Column:
    """A surrogate with more room than its format has: a second family name, or more letters or digits."""
    key = F.xxhash64(entity, F.lit(draw))
    letters, digits = (_same_format(F.lit(kind * (draw - 2)), key) for kind in ("x", "0"))
    return (F.when(address.isNotNull(), F.concat(surrogate, F.lit("-"), F.initcap(_same_format(F.lit("uvwxyz"), key))))
            .when(entity.rlike(f"^{EMAIL}$"), F.concat(letters, surrogate))
            .when(entity.rlike(f"^{ADDRESS}$"), F.concat(surrogate, F.lit(":"), digits)).otherwise(F.concat(surrogate, digits)))


def surrogate_table(entities: DataFrame, secret: str) -> DataFrame:
    """``entity, surrogate`` for distinct ``entity, address`` rows; no two surrogates are equal.

    The number of draws isn't limited. From the fourth on, surrogates grow by one more character each
    time, so a format of which the texts use most values can't run out.
    """
    work, k = new_work_dir(entities.sparkSession, "surrogates"), 0
    known = write_table(entities, f"{work}/entities")
    draw = lambda rows, k: rows.withColumn("surrogate", _surrogate(
        F.col("entity"), F.col("address"), F.xxhash64(F.sha2(F.concat(F.lit(f"{secret}|{k}|"), F.col("entity")), 256))))
    open_rows, settled = known, None
    while True:
        drawn = draw(open_rows, k)
        if k > 2:
            drawn = drawn.withColumn("surrogate", _wider(F.col("entity"), F.col("address"), F.col("surrogate"), k))
        rank = F.row_number().over(Window.partitionBy("surrogate").orderBy("entity"))
        taken = known.select(F.col("entity").alias("surrogate"))
        taken = taken if settled is None else taken.unionByName(settled.select("surrogate"))
        free = drawn.withColumn("_rank", rank).where("_rank = 1").drop("_rank").join(taken, "surrogate", "left_anti")
        free = write_table(free.select("entity", "address", "surrogate"), f"{work}/draw-{k}")
        settled = free if settled is None else settled.unionByName(free)
        open_rows = write_table(open_rows.join(free, "entity", "left_anti"), f"{work}/open-{k}")
        if open_rows.isEmpty():
            return settled.select("entity", "surrogate")
        k += 1


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_entities``, the number of replacements.

    A name found after a form of address is replaced wherever its text has it, and so is its family
    name alone, by that of the surrogate; if two names share it, by that of the first in order. Null
    texts stay null. Rows that repeat id and text get equal results.
    """
    found = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    spotted = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("_doc"), "text", found.alias("found")).where(F.size("found") > 0)
    each = spotted.select("_doc", "text", F.explode(F.array_distinct("found")).alias("entity"))
    before = lambda titles: F.exists(F.array(*map(F.lit, titles)), lambda t: F.contains(F.col("text"), F.concat(t, F.lit(" "), F.col("entity"))))
    address = F.when(F.col("entity").rlike(rf"^{NAME}$"), F.when(
        before(["Mrs", "Mrs.", "Ms", "Ms.", "Frau", "Sra", "Sra.", "Mme", "Mme.", "госпожа"]), "f").otherwise("m"))
    # Other numbers can look like a card's.
    card = ~F.col("entity").rlike(f"^{CARD}$") | F.col("entity").rlike(f"^{FOURS}$")
    each = each.where(card | F.call_function("luhn_check", F.regexp_replace("entity", "[^0-9]", "")))
    each = write_table(each.select("_doc", "entity", address.alias("address")), f"{new_work_dir(docs.sparkSession, 'entities')}/found")
    table = surrogate_table(each.groupBy("entity").agg(F.min("address").alias("address")), secret)
    swaps = each.select("_doc", "entity").distinct().join(table, "entity").groupBy("_doc").agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("_swaps")
    )
    joined = docs.withColumn("_key", F.xxhash64("doc_id", "text")).join(swaps, F.col("_key") == F.col("_doc"), "left")
    names = F.array_sort(F.filter(F.map_keys("_swaps"), lambda e: e.rlike(f"^{NAME}$")))
    joined = joined.withColumn("_names", names)
    family = lambda name: F.substring_index(name, " ", -1)
    listed = F.array_join(F.concat("_names", F.transform("_names", family)), "|")
    again = F.concat(F.lit(ENTITY + r"|(?<![\p{L}\p{N}])(?:"), listed, F.lit(r")(?![\p{L}\p{N}])"))
    pattern = F.when(F.size("_names") > 0, again).otherwise(F.lit(ENTITY))

    def swap(e: Column) -> Column:
        name = F.try_element_at(F.filter("_names", lambda n: family(n) == e), F.lit(1))
        return F.coalesce(F.try_element_at(F.col("_swaps"), e), family(F.try_element_at(F.col("_swaps"), name)))

    between, entities = F.split("text", pattern, -1), F.regexp_extract_all("text", pattern, F.lit(0))
    pieces = F.zip_with(between, F.transform(entities, lambda e: F.coalesce(swap(e), e)), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    swapped = F.col("_swaps").isNotNull()
    return joined.withColumns({
        "n_entities": F.when(swapped, F.size(F.filter(entities, lambda e: swap(e).isNotNull()))).otherwise(0),
        "text": F.when(swapped, F.array_join(pieces, "")).otherwise(F.col("text")),
    }).select(*[c for c in docs.columns if c != "n_entities"], "n_entities")
