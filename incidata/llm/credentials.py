"""Labelled findings for the secret scan: made-up credentials and look-alikes.

Real labelled findings are secrets themselves and rarely at hand.  These lines
put random strings of public credential formats into the places where people
leave them, and checksums, identifiers, paths, placeholders and plain words
into the same places.  Only what stands for the secret in a line counts as one.
"""

import random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidata.llm.secrets import CONTEXT, candidates

HEX, ALPHANUMERIC, BASE64 = "0123456789abcdef", ascii_letters + digits, ascii_letters + digits + "+/"
#: Credential formats: fixed beginning, alphabet and length of the rest.
FORMATS = {
    "cloud access key": ("AKIA", ascii_uppercase + "234567", 16),
    "cloud secret key": ("", BASE64, 40),
    "code host token": ("ghp_", ALPHANUMERIC, 36),
    "code host app token": ("glpat-", ALPHANUMERIC + "_-", 20),
    "chat token": ("xoxb-", digits + ascii_lowercase, 40),
    "maps key": ("AIza", ALPHANUMERIC + "_-", 35),
    "payment key": ("sk_live_", ALPHANUMERIC, 24),
    "mail key": ("SG.", ALPHANUMERIC + "_-", 60),
    "web token": ("eyJhbGciOiJIUzI1NiJ9.", ALPHANUMERIC + "_-", 60),
    "package token": ("npm_", ALPHANUMERIC, 36),
    "hexadecimal token": ("", HEX, 40),
    "short hexadecimal token": ("", HEX, 32),
    "random password": ("", ALPHANUMERIC + "!@#$%^*.-_", 14),
}
NAMES = "password passwd pwd secret token api_key apikey access_key client_secret auth_token private_key DB_PASSWORD DB_PWD SECRET_KEY API_TOKEN".split()
#: How a secret is given a name; {n} is the name, {v} the value.
NAMED = ('{n} = "{v}"', "{n}='{v}'", "{n}: {v}", '"{n}": "{v}"', "export {n}={v}", "{n}={v}", "--{n}={v}", "the {n} is '{v}' now")
#: Where a token of a known format stands without a name.
BARE = ("{w} {v} {x}", "{w} {x} {v}", "found {v} in the {w}", "the {w} has {v} in it", "use {v} to log in", "I pushed with {v} yesterday", "Authorization: Bearer {v}", "curl -H 'X-Auth: {v}'", "{v}")
HARMLESS_NAMES = "name title color version commit checksum path file host region status message city id etag".split()
DIGESTS = ("commit {v}", "sha256sum: {v}", "sha1 = {v}", "checksum: {v}", "merge {v} into main", "etag: \"{v}\"", "md5 {v}", "revision {v}", "digest='{v}'")
WORDS = "river stone winter station market yellow garden window letter travel summer bridge orange silver music forest planet dragon monkey football".split()
PLACEHOLDERS = "changeme your_password_here <password> example ${PASSWORD} xxxxxxxxxxxx ******** None null true os.environ[TOKEN] getpass() placeholder required string".split()


def _drawn(own: random.Random, beginning: str, letters: str, length: int) -> str:
    return beginning + "".join(own.choices(letters, k=length))


def _chosen_password(own: random.Random) -> str:
    """A password as people choose them: words, digits and marks."""
    word = own.choice(WORDS)
    return own.choice([f"{word}{own.randint(0, 9999)}", f"{word.capitalize()}{own.randint(1, 99)}{own.choice('!?#$*')}", f"{word}-{own.choice(WORDS)}-{own.randint(0, 99)}",
                       word.replace("e", "3").replace("o", "0") + own.choice("!1$")])


def made_up_lines(count: int, seed: int = 11, formats: tuple[str, ...] = tuple(FORMATS)) -> list[tuple[str, str | None]]:
    """(line, secret in it or None): `count` lines, half of them with a secret of one of `formats` or a chosen password."""
    own, lines = random.Random(seed), []
    for i in range(count):
        name, words = own.choice(NAMES), own.choices(WORDS, k=6)
        if i % 2 == 0:
            kind = own.choice([*formats, "chosen password", "chosen password"])
            value = _chosen_password(own) if kind == "chosen password" else _drawn(own, *FORMATS[kind])
            # A string without a beginning of its own tells nothing unless it has a name.
            bare = kind in FORMATS and FORMATS[kind][0] and own.random() < 0.5
            line, secret = (own.choice(BARE) if bare else own.choice(NAMED)).format(n=name, v=value, w=words[0], x=words[1]), value
        else:
            line, secret = own.choice([
                lambda: own.choice(DIGESTS).format(v=_drawn(own, "", HEX, own.choice([32, 40, 64]))),
                lambda: own.choice(NAMED).format(n=own.choice(HARMLESS_NAMES), v=own.choice([*words, f"{words[0]} {words[1]}", f"{own.randint(0, 9)}.{own.randint(0, 20)}.{own.randint(0, 9)}"])),
                lambda: own.choice(NAMED).format(n=name, v=own.choice(PLACEHOLDERS)),
                lambda: f"see /{'/'.join(words[:4])}/{words[4]}{own.randint(1, 99)}.txt for {words[5]}",
                lambda: f"id: {'-'.join(_drawn(own, '', HEX, n) for n in (8, 4, 4, 4, 12))}",
                lambda: f"the {words[0]} said: \"{words[1]}\" and {words[2]}_{words[3]}_{words[4]}",
                lambda: f"{''.join(words[:3])} {''.join(w.capitalize() for w in words[3:])} {own.randint(10**11, 10**15)}",
            ])(), None
        lines.append((f"{' '.join(own.choices(WORDS, k=own.randint(0, 5)))} {line}".strip(), secret))
    return lines


def made_up_findings(spark: SparkSession, count: int = 12_000, seed: int = 11, formats: tuple[str, ...] = tuple(FORMATS)) -> DataFrame:
    """Labelled findings (secret_text, before, label) from made-up lines; parts of a secret are left out."""
    rows = []
    for line, secret in made_up_lines(count, seed, formats):
        first = line.find(secret) if secret else len(line)
        last = first + len(secret or "")
        for start, end in candidates(line):
            if (start, end) == (first, last) or end <= first or start >= last:
                rows.append((line[start:end], line[max(0, start - CONTEXT):start], int(start == first)))
    return spark.createDataFrame(rows, "secret_text string, before string, label int")


def with_plain_words(labelled: DataFrame, found: DataFrame, most: int = 5_000) -> DataFrame:
    """Add up to `most` findings of the corpus that are words of letters in running text, as harmless ones.

    They show the forest the corpus's own language.
    """
    prose = found.where(F.col("secret_text").rlike(r"^\p{L}+$") & F.coalesce(F.col("before").rlike(r"(^|[^=:\"'`\s])\s*$"), F.lit(True)))
    prose = prose.select("secret_text", "before").orderBy(F.xxhash64("secret_text", "before"), "secret_text", "before").limit(most)
    return labelled.select("secret_text", "before", "label").union(prose.withColumn("label", F.lit(0)))
