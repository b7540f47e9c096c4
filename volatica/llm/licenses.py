"""License scan by ordered signature rules.

A rule is a pattern with a keyword, a priority and a label. Every match of the pattern holds the keyword, so only
rules whose keyword a text holds are tried, on the whole text: notices may run over line ends. Many rules share a keyword,
as each one costs a search of every text; what else their matches hold is looked for only where it stands.
Detections may overlap: one that lies within another of higher priority, or within a longer one of the same
priority, is suppressed, so that "GNU Lesser General Public License" doesn't count as the GPL as well.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volatica.llm.common import let

#: What stands between words: every ASCII character but small letters and digits, in a lower-cased text.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that are reported at every place: their words and label.
PHRASES = ((("cc", "by"), "cc-by"), (("general", "public", "license"), "gpl"), (("all", "rights", "reserved"), "reserved"))

V = r",?(?:\s*(?:version|v\.?))?\s*"
#: Ends a version number, so that "Apache 2.4" isn't taken for version 2.
END = r"(?!\.?[0-9])"
#: License names as they stand in notices: label, keyword, pattern of the name, SPDX identifier, address. A keyword
#: is a single word, as any white space may stand between words.
NAMES = (
    ("apache-2.0", "apache", rf"apache(?:\s+software)?(?:\s+licen[cs]e)?{V}2(?:\.0)?{END}", "apache-2.0", "apache.org/licenses/license-2.0"),
    ("apache-1.1", "apache", rf"apache(?:\s+software)?(?:\s+licen[cs]e)?{V}1\.1{END}", "apache-1.1", "apache.org/licenses/license-1.1"),
    ("apache", "apache", r"apache(?:\s+software)?\s+licen[cs]e", "apache", "apache.org/licenses"),
    ("mit", "licen", r"(?:mit|expat)\s+licen[cs]e", "mit", "opensource.org/licenses/mit"),
    ("mit-0", "attribution", r"mit\s+no\s+attribution(?:\s+licen[cs]e)?", "mit-0", "opensource.org/licenses/mit-0"),
    ("bsd-2-clause", "bsd", r"(?:(?:simplified|2-clause|two-clause)\s+bsd|bsd[\s-]+(?:2|two)[\s-]+clause)(?:\s+licen[cs]e)?", "bsd-2-clause", "opensource.org/licenses/bsd-2-clause"),
    ("bsd-3-clause", "bsd", r"(?:(?:new|modified|revised|3-clause|three-clause)\s+bsd|bsd[\s-]+(?:3|three)[\s-]+clause)(?:\s+licen[cs]e)?", "bsd-3-clause", "opensource.org/licenses/bsd-3-clause"),
    ("bsd-4-clause", "bsd", r"(?:(?:original|4-clause|four-clause)\s+bsd|bsd[\s-]+(?:4|four)[\s-]+clause)(?:\s+licen[cs]e)?", "bsd-4-clause", "spdx.org/licenses/bsd-4-clause"),
    ("bsd", "bsd", r"bsd\s+licen[cs]e", "bsd", "opensource.org/licenses/bsd-license"),
    ("0bsd", "bsd", r"(?:zero-clause|0-clause)\s+bsd(?:\s+licen[cs]e)?", "0bsd", "opensource.org/licenses/0bsd"),
    ("isc", "isc", r"isc\s+licen[cs]e", "isc", "opensource.org/licenses/isc"),
    ("gpl-1.0", "licen", rf"(?:gnu\s+)?general\s+public\s+licen[cs]e{V}1(?:\.0)?{END}", "gpl-1.0", "gnu.org/licenses/gpl-1.0"),
    ("gpl-2.0", "licen", rf"(?:gnu\s+)?general\s+public\s+licen[cs]e{V}2(?:\.0)?{END}", "gpl-2.0", "gnu.org/licenses/gpl-2.0"),
    ("gpl-3.0", "licen", rf"(?:gnu\s+)?general\s+public\s+licen[cs]e{V}3(?:\.0)?{END}", "gpl-3.0", "gnu.org/licenses/gpl-3.0"),
    ("gpl", "licen", r"(?:gnu\s+)?general\s+public\s+licen[cs]e", "gpl", "gnu.org/licenses/gpl"),
    ("lgpl-2.1", "lesser", rf"(?:gnu\s+)?lesser\s+general\s+public\s+licen[cs]e{V}2\.1{END}", "lgpl-2.1", "gnu.org/licenses/lgpl-2.1"),
    ("lgpl-3.0", "lesser", rf"(?:gnu\s+)?lesser\s+general\s+public\s+licen[cs]e{V}3(?:\.0)?{END}", "lgpl-3.0", "gnu.org/licenses/lgpl-3.0"),
    ("lgpl", "licen", r"(?:gnu\s+)?(?:lesser|library)\s+general\s+public\s+licen[cs]e", "lgpl", "gnu.org/licenses/lgpl"),
    ("agpl-3.0", "affero", rf"(?:gnu\s+)?affero\s+general\s+public\s+licen[cs]e{V}3(?:\.0)?{END}", "agpl-3.0", "gnu.org/licenses/agpl-3.0"),
    ("agpl", "affero", r"(?:gnu\s+)?affero\s+general\s+public\s+licen[cs]e", "agpl", "gnu.org/licenses/agpl"),
    ("gfdl", "documentation", r"(?:gnu\s+)?free\s+documentation\s+licen[cs]e", "gfdl-1.3", "gnu.org/licenses/fdl"),
    ("mpl-1.1", "mozilla", rf"mozilla\s+public\s+licen[cs]e{V}1\.1{END}", "mpl-1.1", "mozilla.org/mpl/1.1"),
    ("mpl-2.0", "mozilla", rf"mozilla\s+public\s+licen[cs]e{V}2(?:\.0)?{END}", "mpl-2.0", "mozilla.org/mpl/2.0"),
    ("mpl", "mozilla", r"mozilla\s+public\s+licen[cs]e", "mpl", "mozilla.org/mpl"),
    ("epl-1.0", "eclipse", rf"eclipse\s+public\s+licen[cs]e{V}1(?:\.0)?{END}", "epl-1.0", "eclipse.org/legal/epl-v10"),
    ("epl-2.0", "eclipse", rf"eclipse\s+public\s+licen[cs]e{V}2(?:\.0)?{END}", "epl-2.0", "eclipse.org/legal/epl-2.0"),
    ("cddl-1.0", "distribution", r"common\s+development\s+and\s+distribution\s+licen[cs]e", "cddl-1.0", "opensource.org/licenses/cddl-1.0"),
    ("artistic-2.0", "artistic", rf"artistic\s+licen[cs]e{V}2(?:\.0)?{END}", "artistic-2.0", "opensource.org/licenses/artistic-2.0"),
    ("artistic", "artistic", r"artistic\s+licen[cs]e", "artistic-1.0", "opensource.org/licenses/artistic"),
    ("zlib", "zlib", r"zlib(?:/libpng)?\s+licen[cs]e", "zlib", "opensource.org/licenses/zlib"),
    ("bsl-1.0", "boost", r"boost\s+software\s+licen[cs]e", "bsl-1.0", "boost.org/license_1_0"),
    ("unlicense", "unlicense", r"(?:the\s+)?unlicense", "unlicense", "unlicense.org"),
    ("wtfpl", "wtfpl", r"wtfpl", "wtfpl", "wtfpl.net"),
    ("python-2.0", "licen", r"(?:python\s+software\s+foundation|psf)\s+licen[cs]e", "python-2.0", "docs.python.org/license"),
    ("ofl-1.1", "font", r"(?:sil\s+)?open\s+font\s+licen[cs]e", "ofl-1.1", "scripts.sil.org/ofl"),
    ("eupl-1.2", "european", r"european\s+union\s+public\s+licen[cs]e", "eupl-1.2", "joinup.ec.europa.eu/collection/eupl"),
    ("odbl-1.0", "database", r"open\s+database\s+licen[cs]e", "odbl-1.0", "opendatacommons.org/licenses/odbl"),
    ("cc0-1.0", "cc0", r"cc0(?:\s+1\.0)?", "cc0-1.0", "creativecommons.org/publicdomain/zero"),
    ("public-domain", "domain", r"(?:in|into|to)\s+the\s+public\s+domain", "publicdomain", "creativecommons.org/publicdomain/mark"),
)
#: Creative Commons conditions: label part, short form, spelled out, address.
CC = (
    ("by", r"by", r"attribution"),
    ("by-sa", r"by[\s-]+sa", r"attribution[\s-]+share\s?alike"),
    ("by-nc", r"by[\s-]+nc", r"attribution[\s-]+non-?commercial"),
    ("by-nd", r"by[\s-]+nd", r"attribution[\s-]+no-?deriv(?:ative)?s"),
    ("by-nc-sa", r"by[\s-]+nc[\s-]+sa", r"attribution[\s-]+non-?commercial[\s-]+share\s?alike"),
    ("by-nc-nd", r"by[\s-]+nc[\s-]+nd", r"attribution[\s-]+non-?commercial[\s-]+no-?deriv(?:ative)?s"),
)
#: Sentences of license texts and reservations that name no license.
SENTENCES = (
    ("mit", "hereby", r"permission\s+is\s+hereby\s+granted,\s+free\s+of\s+charge"),
    ("isc", "permission", r"permission\s+to\s+use,\s+copy,\s+modify,\s+and(?:/or)?\s+distribute\s+this\s+software"),
    ("bsd", "redistribution", r"redistribution\s+and\s+use\s+in\s+source\s+and\s+binary\s+forms"),
    ("proprietary", "prior", r"without\s+(?:the\s+)?prior\s+written\s+(?:permission|consent)"),
    ("reserved", "reserved", r"(?:all|some)\s+rights\s+reserved"),
    ("copyright", "copyright", r"copyright\s+(?:\(c\)|©)?\s*(?:19|20)[0-9]{2}"),
)
#: A part of license names that a match may lack.
OPTIONAL = r"(?:\s+licen[cs]e)?"
PRIORITIES = 4
#: How a license may be referred to: priority (1 the highest), how sure the finding is, what stands around the name.
NOTICES = (
    (2, 0.9, r"licen[cs]ed\s+under\s+(?:the\s+|an?\s+)?(?:terms\s+of\s+the\s+)?{}"),
    (2, 0.9, r"(?:released|distributed|published|available|provided)\s+under\s+(?:the\s+|an?\s+)?(?:terms\s+of\s+the\s+)?{}"),
    (3, 0.7, r"\b{}"),
)


def signature_rules() -> list[dict]:
    """All rules, made of each license name in each kind of reference, its identifier and its address."""
    rules = []

    def add(label: str, keyword: str, pattern: str, priority: int, sure: float) -> None:
        # "cc" stands in many words, such as "account".
        needs = r"cc[\s-]+by" if keyword == "cc" else keyword.replace(".", r"\.")
        shared = "licen" if "licen" in pattern.replace(OPTIONAL, "") else keyword
        rules.append({"label": label, "keyword": shared, "needs": needs, "pattern": pattern, "priority": priority, "sure": sure})

    names = list(NAMES)
    for part, short, spelled in CC:
        for version in ("4.0", "3.0", "2.0"):
            number = version.replace(".", r"\.")
            names.append((f"cc-{part}-{version}", "cc", rf"cc[\s-]+{short}[\s-]+{number}", f"cc-{part}-{version}", f"creativecommons.org/licenses/{part}/{version}"))
            add(f"cc-{part}-{version}", "creative", rf"creative\s+commons\s+{spelled}\s+{number}", 3, 0.9)
        add(f"cc-{part}", "cc", rf"\bcc[\s-]+{short}\b", 4, 0.6)
        add(f"cc-{part}", "creative", rf"creative\s+commons\s+{spelled}", 4, 0.7)
    for label, keyword, name, spdx, address in names:
        add(label, "spdx", rf"spdx-license-identifier:\s*{spdx.replace('.', chr(92) + '.')}(?:-only|-or-later)?(?![\w.-])", 1, 1.0)
        add(label, address.split("/")[0], address.replace(".", r"\."), 1, 1.0)
        for priority, sure, around in NOTICES:
            add(label, keyword, around.format(f"(?:{name})"), priority, sure)
    for label, keyword, pattern in SENTENCES:
        add(label, keyword, pattern, 3, 0.8)
    return rules


def running(values: Column, joined) -> Column:
    """Each value joined with all before it, in steps of doubling reach."""

    def stepped(values: Column) -> Column:
        steps = F.filter(F.array(*[F.lit(1 << k) for k in range(30)]), lambda step: step < F.size(values))
        return F.aggregate(steps, values, lambda all_, step: F.transform(all_, lambda x, i: F.when(i >= step, joined(x, F.get(all_, i - step))).otherwise(x)))

    return let(values, stepped)


def detections(text: Column, rules: list[dict]) -> Column:
    """``array<struct<label, priority, sure, start, stop>>`` of all matches in a lower-cased text."""
    by_keyword: dict[str, dict[str, list[dict]]] = {}
    for rule in rules:
        by_keyword.setdefault(rule["keyword"], {}).setdefault(rule["needs"], []).append(rule)
    table = json.dumps([{"keyword": k, "groups": [{"needs": n, "rules": r} for n, r in groups.items()]} for k, groups in by_keyword.items()])
    table = F.from_json(F.lit(table), "array<struct<keyword:string,groups:array<struct<needs:string,rules:array<struct<label:string,pattern:string,priority:int,sure:double>>>>>>")

    def spans(rule: Column, found: Column) -> Column:
        # What lies between the matches tells where they are.
        def placed(between: Column) -> Column:
            stops = running(F.transform(found, lambda match, i: F.char_length(F.get(between, i)) + F.char_length(match)), lambda x, before: x + before)
            one = lambda match, stop: F.struct(rule["label"].alias("label"), rule["priority"].alias("priority"), rule["sure"].alias("sure"), (stop - F.char_length(match)).alias("start"), stop.alias("stop"))
            return F.zip_with(found, stops, one)

        return let(F.split(text, rule["pattern"], -1), placed)

    empty = F.array().cast("array<struct<label:string,priority:int,sure:double,start:int,stop:int>>")
    groups = F.flatten(F.transform(F.filter(table, lambda k: F.contains(text, k["keyword"])), lambda k: k["groups"]))
    tried = F.flatten(F.transform(F.filter(groups, lambda g: F.rlike(text, g["needs"])), lambda g: g["rules"]))
    return F.flatten(F.transform(tried, lambda r: let(F.regexp_extract_all(text, r["pattern"], F.lit(0)), lambda m: F.when(F.size(m) > 0, spans(r, m)).otherwise(empty))))


def unsuppressed(found: Column) -> Column:
    """The detections that lie in no other of higher priority and in no longer one of the same priority."""
    # Sorted by start, longer ones first, a detection lies in an earlier one exactly if that one reaches as far.
    reach = lambda x: x["stop"].cast("long") * (1 << 32) - x["start"]

    def free(sorted_: Column) -> Column:
        of = lambda priority: F.transform(sorted_, lambda x: F.when(x["priority"] == priority, reach(x)))
        furthest = F.array(*[running(of(p), F.greatest) for p in range(1, PRIORITIES + 1)])

        def uncovered(furthest: Column) -> Column:
            def covered(x: Column, i: Column) -> Column:
                out = F.get(F.get(furthest, x["priority"] - 1), i) > reach(x)
                for p in range(1, PRIORITIES):
                    out = out | F.coalesce((x["priority"] > p) & (F.get(furthest[p - 1], i) >= reach(x)), F.lit(False))
                return out

            return F.filter(sorted_, lambda x, i: ~covered(x, i))

        return let(furthest, uncovered)

    keyed = F.transform(found, lambda x: F.struct(x["start"].alias("start"), (-x["stop"]).alias("stop"), x["priority"].alias("priority"), x.alias("found")))
    return F.when(F.size(found) < 2, found).otherwise(let(F.transform(F.array_sort(keyed), lambda x: x["found"]), free))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, BETWEEN), "")


def phrase_places(text: Column) -> Column:
    """``array<struct<at, label>>``: word positions, from 0, where the words of a phrase stand in a row."""

    def labelled(words: Column) -> Column:
        def one(word: Column, at: Column) -> Column:
            label = F
            for phrase, name in PHRASES:
                fits = word == phrase[0]
                for i, other in enumerate(phrase[1:], 1):
                    fits = fits & (F.get(words, at + i) == other)
                label = label.when(fits, F.lit(name))
            return F.struct(at.cast("long").alias("at"), label.otherwise(F.lit(None).cast("string")).alias("label"))

        return F.filter(F.transform(words, one), lambda x: x["label"].isNotNull())

    possible = F.lit(False)
    for phrase, _ in PHRASES:
        every = F.lit(True)
        for word in phrase:
            every = every & F.contains(text, F.lit(word))
        possible = possible | every
    return F.when(possible, let(words_of(text), labelled)).otherwise(F.array().cast("array<struct<at:bigint,label:string>>"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License findings of each whole text; a null text counts as an empty one.

    Returns ``doc_id, n_words``, the number of phrase places ``n_base``, the smallest and largest word position
    of one (``first_word``, ``last_word``, else null), their ``base_labels``, all ``labels`` (distinct, sorted,
    joined by commas, empty if none), the surviving ``detections``, and ``score``: how sure the surest finding is.
    """
    rules = signature_rules()
    text = F.lower(F.coalesce("text", F.lit("")))
    found = let(detections(F.col("text"), rules), unsuppressed)
    rows = docs.select("doc_id", text.alias("text"))
    rows = rows.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"), phrase_places(F.col("text")).alias("places"), found.alias("detections"))
    named = lambda array: F.array_distinct(F.transform(array, lambda x: x["label"]))
    at = lambda: F.transform("places", lambda x: x["at"])
    joined = lambda array: F.array_join(F.array_sort(array), ",")
    sure = F.array_max(F.concat(F.array(F.when(F.size("places") > 0, 0.5).otherwise(0.0)), F.transform("detections", lambda x: x["sure"])))
    return rows.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(at()).alias("first_word"),
        F.array_max(at()).alias("last_word"),
        joined(named(F.col("places"))).alias("base_labels"),
        joined(F.array_union(named(F.col("places")), named(F.col("detections")))).alias("labels"),
        "detections",
        sure.alias("score"),
    )
