"""Credentials in documents: candidate strings, judged by a random forest.

Any long run of letters and digits may be a key or a password, and so may whatever
is assigned to a name like ``password``; most are ids, numbers, addresses or plain
words. A forest trained on labelled findings removes the false
ones by the string's length, how its character classes alternate, how much of
it is made of dictionary words, where it was found and the words around it.

All steps are DataFrame expressions and MLlib's DataFrame API.
"""

from __future__ import annotations

from base64 import b32encode, b64encode
from hashlib import sha256

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigclass.llm.tables import broadcast_if_small, join_documents, let, unused, written

#: A run of these characters with a digit in it is a candidate wherever it stands.
VALUE = r"[A-Za-z0-9+/_\-]{12,}"
MASK = "[credential removed]"

#: Names whose values are secrets.
NAMES = r"pass(?:w|phrase|code|\b)|pwd|secret|token|(?:api|access).?key|auth|credential|private"
#: Such a name and what is assigned to it: the text in quotes on one line (group 4), or
#: else all up to a space, without closing punctuation (group 6).
ASSIGNED = (
    rf"""((?i:{NAMES})[\w.\-]{{0,64}}+[\\"'`\])]*[ \t]*(?::[ \t]*\w+[ \t]*=(?!=)|=>|:=|=+|:)[ \t]*(?:(?i:bearer|basic)[ \t]+)?)"""
    r"""(?:([bBrRuUfF]{0,2})(\\*["'`])(?!\3)([^\n]+?)(?<!\\)(?=\3)"""
    r"""|(["'`]?)(?![{\[(]*(?:["'`\s]|$))([^\s"'`](?:\S*[^\s,;.)}\]"'`])?))"""
)
#: Stands around assigned values where a text is cut; no text has these code points, as they are no characters.
EDGE = "\uffff\ufffe\uffff"

#: Values that only stand for a secret: names of types and settings, placeholders, and code that fetches it.
STAND_IN = (
    r"(?i)^(?:none|null|nil|undefined|true|false|yes|no|required|optional|string|str|int|bytes|password|secret|token|x+|\*+|your.*)$"
    r"|^[<$%{]+\w|^[A-Za-z_]\w*(?:\.[A-Za-z_]\w*)+$|^[A-Za-z_][\w.]*[(\[]|^https?://"
)

#: Common English words and parts of names in code; what they cover of a value was not drawn at random.
DICTIONARY = """about access account action address admin after array async back base block branch build button cache call case
change char check class client code color column commit config connect content control copy count create data date debug default
delete detail device document domain download element email empty enable error event example export field file filter first flag
float form format frame from function get global group handle header height hidden host image import index info init input insert
integer item join label language last layout length level library line link list load local location login main manager master
media member menu message method mode model module name network node null number object open option order output package page
panel param parent path payload phone photo player plugin point port post process product profile project property public query
read record release remove report request reset resource response result return route sample save schema screen script search
select send server service session setting size source start state status stream string style submit system table target task
template test text thread time title total type update upload user value version video view widget width window with world write""".split()


def examples() -> list[tuple[str, int]]:
    """Lines with one finding each, and whether it is a credential (1) or not (0).

    They stand for the usual forms, so that a forest knows both kinds whatever a corpus
    holds: keys and random passwords assigned to a name or alone in a known format, against
    numbers, checksums, ids, addresses, paths and names; short passwords and passphrases against
    plain words, placeholders and code. All values are made up, most of them from hashes.
    """
    words = "river candle orange tiger planet velvet copper walnut saddle meadow falcon pepper".split()
    lines = []
    for i in range(12):
        drawn = sha256(f"example {i}".encode())
        code, mixed, number = drawn.hexdigest(), b64encode(drawn.digest()).decode().rstrip("="), str(int(drawn.hexdigest(), 16))
        cloud = "AKIA" + b32encode(drawn.digest()).decode()[:15] + str(i % 10)
        word, phrase = words[i], [words[(i * k + k) % 12] for k in (1, 5, 7, 11)]
        secrets = [
            f'token = "{code[:40]}"', f"password={code[:18]}", f"export SECRET_KEY={mixed[:40]}", f'"api_key": "{code[:32]}",',
            f"auth_token: {mixed[:24]}", f"and {cloud} then", f"aws_key = '{cloud}'", f"the key {cloud}",
            f'password="{mixed[:4]}&{number[:3]}"', f"pwd={word}{number[:2]}", f"DB_PASSWORD={word.title()}#{number[:4]}!", f'passphrase = "{" ".join(phrase)}"',
            f"secret={''.join(phrase[:3])}", f"password: '{''.join(phrase[:2])}'", f"password: {word.title()}{number[:3]}$", f'"password": "{word}-{phrase[1]}"',
        ]
        others = [
            f"card {number[:16]} and", f"the {number[:16]} of", f"call {number[:12]} now", f"order {number[:14]}, sent", f"commit {code[:40]}",
            f"sha256: {code}", f"id {code[:8]}-{code[8:12]}-4{code[13:16]}-a{code[17:20]}-{code[20:32]}", f"mail first-last-{number[:4]}@example.com",
            f"see https://example.com/articles/{number[:4]}/report-part-{i}", f"in /usr/lib/python3/module-{i}/files", f"image_size_{number[:3]}x{number[3:6]} is",
            f"author: {word.title()} and", f"max_tokens={number[:3]}", f"token: {word} is", f"secret: the {word}", f"password=${{{word.upper()}_PASSWORD}}",
            f"password = {word}.password", f"token = get_{word}_token()", f"password=<{word}>", f"auth_url = https://{word}.example.com/login",
            f"password: {('required', 'optional', 'string', 'null', 'None', 'true')[i % 6]}", f"private = {('true', 'false', 'None')[i % 3]}",
        ]
        lines += [(line, 1) for line in secrets] + [(line, 0) for line in others]
    return lines


def features() -> dict[str, Column]:
    """What the forest sees of a candidate."""
    return {
        "length": F.length("value"),
        "transitions": F.length(F.regexp_replace("value", r"[a-z](?=[a-z])|[A-Z](?=[A-Z])|[0-9](?=[0-9])", "")) / F.length("value"),
        "digits": F.length(F.regexp_replace("value", "[^0-9]", "")) / F.length("value"),
        "capitals": F.length(F.regexp_replace("value", "[^A-Z]", "")) / F.length("value"),
        "hexadecimal": F.col("value").rlike("^[0-9a-f]+$").cast("int"),
        "symbols": F.length(F.regexp_replace("value", r"[\p{L}0-9]", "")) / F.length("value"),
        "stand_in": F.col("value").rlike(STAND_IN).cast("int"),
        "distinct": F.size(F.array_distinct(F.split("value", ""))),
        "dictionary": 1 - F.length(F.regexp_replace(F.lower("value"), "|".join(DICTIONARY), "")) / F.length("value"),
        "example_path": F.lower(F.coalesce("path", F.lit(""))).rlike("test|example|sample|mock|fixture|doc").cast("int"),
        "named_secret": F.lower("before").rlike(NAMES).cast("int"),
        "named_other": F.lower("before").rlike("mail|phone|card|sha|hash|commit|uuid|checksum|version|url|http|author(?!i)|tokens").cast("int"),
        "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$").cast("int"),
        "quoted": F.col("before").rlike("[\"'`]$").cast("int"),
        "after_colon": F.col("before").rlike(r":\s+$").cast("int"),
        "address": F.concat("before", "after").rlike(r"@|\w\.\w").cast("int"),
    }


def _cut(text: Column | str) -> Column:
    """The text in parts; every second one is a value assigned to a secret's name."""
    return F.split(F.regexp_replace(text, ASSIGNED, f"$1$2$3$5{EDGE}$4$6{EDGE}"), EDGE)


def candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id, text_key, word, value, before, after, path for every string of ``docs``
    that might be a credential: ``word`` is its place among the words of the text,
    ``before`` and ``after`` hold the text next to it. Column ``path`` of ``docs``, if
    named, tells where a document comes from. NULL and empty texts have none."""
    def near(words: Column, i: Column) -> Column:
        return F.coalesce(F.get(words, i), F.lit(""))

    def runs(words: Column) -> Column:
        likely = lambda w: (F.length(w) >= 12) & w.rlike(VALUE) & w.rlike("[0-9]")
        places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: likely(F.get(words, i)))
        return F.transform(places, lambda i: F.struct(
            i.alias("word"), F.get(words, i).alias("found"), F.concat_ws(" ", near(words, i - 2), near(words, i - 1), F.lit("")).alias("left"),
            near(words, i + 1).alias("right"), F.lit(None).cast("string").alias("assigned"),
        ))

    def assigned(words: Column, parts: Column) -> Column:
        spaces = F.transform(parts, lambda p: F.regexp_count(p, F.lit(r"\s+")))
        starts = F.aggregate(spaces, F.array(F.lit(0)), lambda all, n: F.array_append(all, F.element_at(all, -1) + n))
        run = lambda v: v.rlike(f"^{VALUE}$") & v.rlike("[0-9]")  # found among the runs
        places = F.filter(F.sequence(F.lit(0), F.size(parts) - 1), lambda k: (k % 2 == 1) & ~run(F.get(parts, k)))

        def finding(k: Column, at: Column) -> Column:
            edge = F.right(F.get(parts, k - 1), F.lit(100))
            left = F.concat_ws(" ", near(words, at - 2), near(words, at - 1), F.regexp_extract(edge, r"(\S*)$", 1))
            right = F.concat(F.regexp_extract(F.left(F.get(parts, k + 1), F.lit(100)), r"^(\S*)", 1), F.lit(" "), near(words, at + F.get(spaces, k) + 1))
            return F.struct(
                at.alias("word"), F.lit(None).cast("string").alias("found"), F.when(F.lower(left).rlike(NAMES), left).otherwise(edge).alias("left"),
                right.alias("right"), F.get(parts, k).alias("assigned"),
            )

        return let(starts, lambda s: F.transform(places, lambda k: finding(k, F.get(s, k))))

    source = F.col(path).cast("string") if path else F.lit(None).cast("string")
    found = let(F.split("text", r"\s+"), lambda words: F.concat(runs(words), let(_cut("text"), lambda parts: assigned(words, parts))))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), source.alias("path"), F.explode(found).alias("at"))
    values = F.array_distinct(F.filter(F.regexp_extract_all("at.found", F.lit(f"({VALUE})")), lambda v: v.rlike("[0-9]")))
    value = F.explode(F.when(F.col("at.assigned").isNull(), values).otherwise(F.array("at.assigned")))
    part = lambda side: F.call_function("substring_index", F.col("found"), F.col("value"), F.lit(side))
    return rows.select("doc_id", "text_key", "path", "at.*", value.alias("value")).select(
        "doc_id", "text_key", "word", "value", "path",
        F.when(F.col("assigned").isNull(), F.concat("left", part(1))).otherwise(F.col("left")).alias("before"),
        F.when(F.col("assigned").isNull(), F.concat(part(-1), F.lit(" "), "right")).otherwise(F.col("right")).alias("after"),
    )


def known_findings(found: DataFrame) -> DataFrame:
    """The candidates whose ``label`` is beyond doubt: 1 for the key format of a cloud
    provider and for random strings assigned to a secret's name, 0 for plain numbers
    and parts of addresses that are not assigned to such a name."""
    named = (features()["named_secret"] == 1) & (features()["assigned"] == 1)
    mixed = F.col("value").rlike("[0-9].*[A-Za-z]|[A-Za-z].*[0-9]") & F.col("value").rlike(f"^{VALUE}$") & (F.length("value") >= 16)
    secret = F.col("value").rlike("^AKIA[0-9A-Z]{16}$") | (mixed & named)
    other = ~named & (F.col("value").rlike("^[0-9]+$") | F.concat("before", "after").rlike(r"@[\w.]+\.\w"))
    return found.withColumn("label", F.when(secret, 1).when(other, 0)).where("label IS NOT NULL")


def sampled(findings: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` different findings: copies of a document must not crowd out others."""
    kind = ["value", "before", "after"]
    return findings.groupBy(*kind).agg(F.min("path").alias("path"), F.min("label").alias("label")).orderBy(F.xxhash64(*kind), *kind).limit(rows)


def train(findings: DataFrame, rows: int = 20_000, seed: int = 11) -> RandomForestClassificationModel:
    """A forest fitted to ``findings``, candidates with ``label`` 1 (credential) or 0,
    and to ``examples``.

    Of findings with equal value and surroundings, one counts. At most ``rows`` of each
    label are used, chosen by a hash. The
    examples of a label weigh as much as its findings, and both labels weigh the same.
    """
    lines = findings.sparkSession.createDataFrame([(i, *line) for i, line in enumerate(examples())], "doc_id long, text string, label int")
    known = candidates(lines).join(F.broadcast(lines.select("doc_id", "label")), "doc_id")
    labelled = [sampled(findings.where(F.col("label") == x), rows) for x in (0, 1)]
    parts = [_features(part).select("features", F.col("label").cast("double"), F.lit(own).alias("own")) for part, own in ((labelled[0], True), (labelled[1], True), (known, False))]
    sample = written(parts[0].unionByName(parts[1]).unionByName(parts[2]), "credentials")
    count = {(r.label, r.own): r["count"] for r in sample.groupBy("label", "own").count().collect()}
    each = {x: max(1.0, count.get((x, True), 0) / count[x, False]) for x in (0.0, 1.0)}
    total = {x: count.get((x, True), 0) + each[x] * count[x, False] for x in each}
    weight = F.lit(0.0)
    for x in each:
        share = sum(count.values()) / 2 / total[x]
        weight = F.when(F.col("label") == x, F.when(F.col("own"), share).otherwise(share * each[x])).otherwise(weight)
    return RandomForestClassifier(numTrees=24, maxDepth=6, seed=seed, weightCol="weight").fit(sample.withColumn("weight", weight))


def _features(found: DataFrame) -> DataFrame:
    named = found.select("*", *(column.cast("double").alias(f"_{name}") for name, column in features().items()))
    return VectorAssembler(inputCols=[f"_{name}" for name in features()], outputCol="features").transform(named)


def judge(found: DataFrame, model: RandomForestClassificationModel) -> DataFrame:
    """``found`` with ``score``, the forest's probability that it is a credential."""
    scored = model.transform(_features(found))
    return scored.select(*found.columns, F.get(vector_to_array("probability"), F.lit(1)).alias("score"))


def find_credentials(docs: DataFrame, path: str | None = None, labelled: DataFrame | None = None) -> DataFrame:
    """The candidates of ``docs`` with their score. ``labelled`` are findings to train
    on; by default the candidates of ``docs`` whose label is beyond doubt."""
    found = written(candidates(docs, path), "credentials")
    return judge(found, train(known_findings(found) if labelled is None else labelled))


def without_credentials(docs: DataFrame, path: str | None = None, threshold: float = 0.5) -> DataFrame:
    """``docs``, all rows and columns, with every credential in ``text`` replaced.

    Short values and plain words are replaced only where they are assigned to a
    secret's name, as elsewhere they may mean something else."""
    found = find_credentials(docs, path).where(F.col("score") >= threshold)
    secrets = unused(docs, "secrets")
    values = written(found.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("value"), asc=False).alias(secrets)), "credentials")
    mask = F.lit(MASK)
    hide = lambda part, i: F.when((i % 2 == 1) & F.array_contains(secrets, part), mask).otherwise(part)
    telling = F.filter(secrets, lambda value: (F.length(value) >= 8) & value.rlike(r"[^\p{L}\s]"))
    hidden = F.when(
        F.col(secrets).isNotNull(),
        F.aggregate(telling, F.array_join(F.transform(_cut(docs.text), hide), ""), lambda text, value: F.replace(text, value, mask)),
    )
    return join_documents(docs, broadcast_if_small(values), "left").select(
        *(F.coalesce(hidden, docs.text).alias("text") if c == "text" else docs[c] for c in docs.columns)
    )
