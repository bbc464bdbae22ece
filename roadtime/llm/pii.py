"""Personal data in texts replaced by keyed surrogates of the same kind and format.

Only column expressions are used.  A surrogate comes from a small Feistel cipher that
moves every letter or digit within its own alphabet: upper case stays upper case, vowels
stay vowels, each script keeps its letters, digits stay digits, punctuation stays.  The
cipher is one-to-one among values of one format, so different people stay different and
the same value gets the same surrogate in every document.

People are found after a form of address or an introduction ("my name is"), and by a
common given name before a surname; each name found is then replaced wherever the same
document repeats it.  Not found are people named only otherwise: by a surname alone, by
a rarer given name, in other scripts than Latin and Cyrillic, or in another case ending.
A word that is also a name in its document is replaced there in both senses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadtime.llm.common import stored, table

#: Letters that replace one another: vowels and consonants of the Latin and Cyrillic scripts.
LETTERS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "àáâäèéêëìíîïòóôöùúûü", "çñß", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ"]
ALPHABETS = ["0123456789", *LETTERS, *(a.upper() for a in LETTERS if a != "çñß"), "ÇÑ"]
HEX = ["0123456789", "abcdef", "ABCDEF"]
#: Forms of address that mark a person's name; the form is kept, and so is the gender it shows.
TITLES = ("Mr|Mrs|Ms|Miss|Dr|Prof|Professor|Sir|Herr|Frau|Monsieur|Madame|Mademoiselle|Mme|Mlle|Señor|Señora|Señorita|Sra|Srta|"
          "Господин|Госпожа|господин|госпожа")
#: Words before a name with which people introduce themselves; they are kept too.
INTRODUCTIONS = "(?iu:my name is|mein name ist|ich heiße|je m['’]appelle|mon nom est|me llamo|mi nombre es|меня зовут)"
#: Common given names that are hardly ever another word or a place.
GIVEN = (
    "James|John|Robert|Michael|William|David|Richard|Joseph|Thomas|Charles|Christopher|Daniel|Matthew|Anthony|Steven|Paul|Andrew|Joshua|Kenneth|"
    "Kevin|Brian|George|Edward|Ronald|Timothy|Jason|Jeffrey|Ryan|Jacob|Gary|Nicholas|Eric|Jonathan|Stephen|Larry|Justin|Scott|Benjamin|Samuel|"
    "Mary|Patricia|Jennifer|Linda|Elizabeth|Barbara|Susan|Jessica|Sarah|Karen|Lisa|Nancy|Margaret|Sandra|Ashley|Kimberly|Emily|Donna|Michelle|"
    "Carol|Amanda|Melissa|Deborah|Stephanie|Rebecca|Laura|Helen|Anna|Anne|Ann|Emma|Alice|Julia|Peter|Martin|Hans|Klaus|Jürgen|Wolfgang|Günter|"
    "Stefan|Andreas|Matthias|Ursula|Monika|Sabine|Petra|Heike|Jean|Pierre|Michel|Philippe|Jacques|François|Nicolas|Françoise|Nathalie|Isabelle|"
    "Sylvie|José|Juan|Carlos|Luis|Miguel|Javier|Pablo|Diego|Fernando|María|Maria|Carmen|Ana|Lucía|Александр|Сергей|Владимир|Андрей|Алексей|"
    "Дмитрий|Михаил|Иван|Николай|Елена|Ольга|Наталья|Татьяна|Анна|Мария|Ирина|Екатерина|Светлана")
#: Words that headlines capitalise after a name; they never count as a further name.
SMALL_WORDS = ("The|And|Or|Of|In|On|At|To|For|With|Is|Was|Are|Has|Had|From|By|As|But|He|She|It|We|You|They|This|That|His|Her|Who|When|If|So|An|"
               "Und|Der|Die|Das|Ist|Im|Et|Le|Les|Est|El|Los|Las|En|Y|И|В|На|Он|Она")
NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}+(?:\p{Lu}\p{Ll}+)?"
#: A further name, with initials or particles before it.
FURTHER = rf"[ -](?:\p{{Lu}}\. ?|(?:van|von|der|den|de|da|di|du|del|la) ){{0,3}}(?!(?:{SMALL_WORDS})(?!\p{{L}})){NAME}"
BEFORE_NAME = rf"(?:(?:(?:{TITLES})\.? ){{1,4}}|{INTRODUCTIONS} )"
#: What counts as personal data, by kind; where two kinds fit, the first one counts.
#: A group repeats a few times or without going back: otherwise the matcher needs memory for every repetition.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": r"(?<![A-Za-z])(?i:password|passwd|token|secret|api[_-]?key) ?[=:] ?[\"']?[^\s\"']{6,}",
    "key": r"(?<!\w)(?:AKIA[0-9A-Z]{16}|gh[pousr]_\w{36})(?!\w)",
    "card": r"(?<![\w.-])[3-6]\d{3}(?:[ -]?\d{4}){3}(?!\w)",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?!\w)",
    "id": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "person": rf"(?<![\w\p{{L}}])(?:{BEFORE_NAME}(?:\p{{Lu}}\. ?){{0,4}}{NAME}(?:{FURTHER}){{0,2}}|(?<!San |Saint |St\. )(?:{GIVEN})(?:{FURTHER}){{1,2}})",
}
ANY = "|".join(PATTERNS.values())
#: The kind of a match that only looks like a card; it stays as it is.
NUMBER = "number"
#: A column in use while texts are replaced.
NAMES = "__repeated_names"
#: The part of a match that stays as it is, by kind.
KEPT = {"secret": r"^[\w-]+ ?[=:] ?[\"']?", "key": r"^(?:AKIA|gh._)", "card": r"^\d", "phone": r"^\+\d{1,3}(?=[ .-])", "person": f"^{BEFORE_NAME}"}


def _moved(char: Column, by: Column, alphabets: list[str]) -> Column:
    """``char`` moved ``by`` places within its alphabet, or itself if it is in none."""
    out = F.when(char == "", char)
    for letters in alphabets:
        at = F.instr(F.lit(letters), char)
        out = out.when(at > 0, F.substring(F.lit(letters), ((at - 1 + by) % len(letters) + 1).cast("int"), F.lit(1)))
    return out.otherwise(char)


def cipher(value: Column, key: str, alphabets: list[str]) -> Column:
    """``value`` with each letter and digit replaced within its alphabet, one-to-one for each format."""
    half = F.floor(F.length(value) / 2).cast("int")

    def turn(state: Column, k: Column) -> Column:
        stream = F.sha2(F.concat(F.lit(key), k.cast("string"), F.lower(state["right"])), 512)

        def moved_by(stream: Column) -> Column:
            return F.array_join(F.transform(F.split(state["left"], ""), lambda char, i: _moved(
                char, F.conv(F.substring(stream, ((i * 3) % 120 + 1).cast("int"), F.lit(4)), 16, 10).cast("int"), alphabets)), "")

        # As an element of an array the stream is computed once, not for every letter.
        moved = F.transform(F.array(stream), moved_by)[0]
        return F.struct(state["right"].alias("left"), moved.alias("right"))

    start = F.struct(F.substring(value, F.lit(1), half).alias("left"), F.substring(value, half + 1, F.length(value)).alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(6)), start, turn, lambda s: F.concat(s["left"], s["right"]))


def _address(value: Column, key: str) -> Column:
    """An IPv4 address moved one-to-one among all addresses."""
    part = [F.split(value, r"\.")[k].cast("int") for k in range(4)]

    def turn(state: Column, k: Column) -> Column:
        by = F.conv(F.substring(F.sha2(F.concat_ws("/", F.lit(key), k, state["right"]), 256), 1, 8), 16, 10).cast("long")
        return F.struct(state["right"].alias("left"), ((state["left"] + by) % 65536).cast("int").alias("right"))

    start = F.struct((part[0] * 256 + part[1]).alias("left"), (part[2] * 256 + part[3]).alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(6)), start, turn, lambda s: F.concat_ws(
        ".", *(x for side in ("left", "right") for x in (F.floor(s[side] / 256), s[side] % 256))))


def _checksum(digits: Column) -> Column:
    """The Luhn sum of a digit string, modulo 10; 0 for a valid card number."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 1, c.try_cast("int") * 2 - F.when(c.try_cast("int") > 4, 9).otherwise(0)).otherwise(c.try_cast("int")))
    return F.aggregate(F.filter(doubled, lambda x: x.isNotNull()), F.lit(0), lambda a, x: a + x) % 10


def _card(rest: Column, first: Column, key: str) -> Column:
    """A card number that is valid exactly when the original is: the last digit restores the checksum."""
    body = cipher(F.substring(rest, F.lit(1), F.length(rest) - 1), key, HEX)
    plain = lambda c: F.regexp_replace(c, r"\D", "")
    last = (_checksum(plain(F.concat(first, rest))) - _checksum(plain(F.concat(first, body, F.lit("0")))) + 10) % 10
    return F.concat(body, last.cast("string"))


def surrogate(value: Column, kind: Column, key: str) -> Column:
    """The replacement of one match of a kind."""
    out = F.when(kind == "ip", _address(value, key))
    for name, pattern in PATTERNS.items():
        if name == "ip":
            continue
        kept = F.regexp_extract(value, KEPT[name], 0) if name in KEPT else F.lit("")
        rest = F.substring(value, F.length(kept) + 1, F.length(value))
        if name == "card":
            new = _card(rest, kept, key)
        elif name == "secret":
            new = F.when(rest.rlike("^[0-9a-f]+$"), cipher(rest, key, HEX)).otherwise(cipher(rest, key, ALPHABETS))
        elif name == "email":  # the top-level domain stays
            end = F.regexp_extract(value, r"\.[A-Za-z0-9-]+$", 0)
            domain = F.regexp_extract(value, r"@(.*)\.[A-Za-z0-9-]+$", 1)
            new = F.concat(cipher(F.substring_index(value, "@", 1), key, ALPHABETS), F.lit("@"), cipher(domain, key, ALPHABETS), end)
        elif name == "person":  # word by word, so a surname alone is still the same person; the last letter can show gender
            new = F.array_join(F.transform(F.split(rest, "(?<=[ -])|(?=[ -])"), lambda w: F.concat(
                cipher(F.substring(w, F.lit(1), F.length(w) - 1), key, ALPHABETS), F.substring(w, F.length(w), F.lit(1)))), "")
        else:
            new = cipher(rest, key, ALPHABETS)
        out = out.when(kind == name, F.concat(kept, new))
    return out.otherwise(value)


def _kind(value: Column) -> Column:
    out = F.when(F.lit(False), F.lit(""))
    for name, pattern in PATTERNS.items():
        kind = F.lit(name)
        if name == "card":
            kind = F.when(_checksum(F.regexp_replace(value, r"\D", "")) == 0, kind).otherwise(NUMBER)
        out = out.when(value.rlike(f"^(?:{pattern})$"), kind)
    return out.otherwise("person")  # a name repeated without what marked it


def _repeated_names(found: Column) -> Column:
    """A pattern, to go after the others, for the names among a document's matches; empty if there are none."""
    people = F.filter(found, lambda v: v.rlike(f"^(?:{PATTERNS['person']})$"))
    names = F.flatten(F.transform(people, lambda v: F.regexp_extract_all(F.regexp_replace(v, KEPT["person"], ""), F.lit(NAME), F.lit(0))))
    names = F.array_except(names, F.lit(SMALL_WORDS.split("|")))
    either = F.array_join(F.array_distinct(F.concat(names, F.transform(names, F.upper))), "|")
    return F.when(F.size(names) > 0, F.concat(F.lit(r"|(?<![\w\p{L}])(?=\p{Lu})(?:"), either, F.lit(r")(?=s?(?![\w\p{L}]))"))).otherwise("")


def _digest(value: Column, kind: Column, key: str) -> Column:
    """A keyed digest of a value; spellings of one address, such as 10.0.0.1 and 10.0.00.01, are one value."""
    plain = F.when(kind == "ip", F.regexp_replace(value, r"(?<!\d)0+(?=\d)", "")).otherwise(value)
    return F.sha2(F.concat(F.lit(key), plain), 256)


def with_surrogates(docs: DataFrame, key: str, turns: dict[str, int] | None = None) -> DataFrame:
    """``docs`` with every match in ``text`` replaced, and a column ``replaced``.

    ``replaced`` lists kind, surrogate and a keyed digest of each original value, in
    text order.  Values whose digest is in ``turns`` get the surrogate of that turn.
    Null and empty texts stay as they are with an empty list.
    """
    found = docs.drop("replaced").withColumn("replaced", F.coalesce(F.regexp_extract_all("text", F.lit(ANY), F.lit(0)), F.array()))
    found = found.withColumn(NAMES, F.when(F.size("replaced") > 0, _repeated_names(F.col("replaced"))).otherwise(""))
    pattern = F.concat(F.lit(ANY), F.col(NAMES))
    found = found.withColumn("replaced", F.when(F.col(NAMES) != "", F.regexp_extract_all("text", pattern, F.lit(0))).otherwise(F.col("replaced")))
    one = lambda v: F.struct(_kind(v).alias("kind"), v.alias("value"))
    found = found.withColumn("replaced", F.when(F.size("replaced") > 0, F.transform("replaced", one)).otherwise(F.array().cast("array<struct<kind:string,value:string>>")))

    def made(v: Column) -> Column:
        digest, new = _digest(v["value"], v["kind"], key), surrogate(v["value"], v["kind"], key)
        for turn in sorted(set((turns or {}).values())):
            again = digest.isin([d for d, t in turns.items() if t == turn])
            new = F.when(again, surrogate(v["value"], v["kind"], f"{key}/{turn}")).otherwise(new)
        return F.struct(v["kind"].alias("kind"), new.alias("surrogate"), digest.alias("digest"))

    found = found.withColumn("replaced", F.transform("replaced", made))
    between = F.split("text", pattern, -1)
    new = F.array_join(F.zip_with(between, F.concat("replaced.surrogate", F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    return found.withColumns({"text": F.when(F.size("replaced") > 0, new).otherwise(F.col("text")),
                              "replaced": F.filter("replaced", lambda v: v["kind"] != NUMBER)}).drop(NAMES)


def _each(replaced: DataFrame) -> DataFrame:
    return replaced.where(F.size("replaced") > 0).select(F.explode("replaced").alias("r")).select("r.kind", "r.surrogate", "r.digest")


def collisions(replaced: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one original value, with the lowest digest of these."""
    return (_each(replaced).groupBy("kind", "surrogate").agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
            .where("low <> high").select("kind", "surrogate", "low"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data replaced, checked for collisions and written once.

    If values ever share a surrogate, all but one of them get another, under a key
    derived from ``key``, and the table is written again; other values keep theirs.
    Other columns are kept; a column ``replaced`` is overwritten.
    """
    turns: dict[str, int] = {}
    while True:
        done = stored(with_surrogates(docs, f"{key}/0", turns), "surrogates")
        shared = collisions(done)
        if shared.isEmpty():
            return done
        others = _each(done).join(shared, ["kind", "surrogate"]).where("digest <> low").select("digest").distinct()
        for row in others.collect():  # few: only values of different formats can meet
            turns[row.digest] = turns.get(row.digest, 0) + 1


def documents_without_personal_data(spark: SparkSession, data_dir: str, key: str = "replace-this-key") -> DataFrame:
    """Every document with personal data replaced: its new text and how much of each kind was found."""
    done = replace_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"), key)
    return done.select("doc_id", "text", F.size("replaced").alias("n_replaced"), F.array_sort(F.array_distinct("replaced.kind")).alias("kinds"))
