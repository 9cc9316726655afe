"""Rule sets of the lead features, as plain data compiled to `when` chains.

Every rule set is an ordered list of (label, terms); the first label with a matching
term wins. Terms are regular-expression fragments where noted: a dot matches any one
character and a trailing space is part of the term. Callers may pass their own lists.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlens.functions.text import col, first_number, plain_number, sql_of, sql_str, strip_ws, strip_ws_sql

# ---------------------------------------------------------------- seniority
# Title seniority levels with their 0-5 score, matched as whole words.
SENIORITY_SCORES = {"c_suite": 5, "vp": 4, "director": 3, "manager": 2, "ic": 1, "unknown": 0}

# Base rules of the lead feature table.
SENIORITY_BASE = [
    ("c_suite", ["ceo", "cto", "coo", "cfo", "cpo", "cmo", "chro", "cso", "president", "founder",
                 "co-founder", "owner", "partner", "managing director", "executive director"]),
    ("vp", ["svp", "evp", "vice president", "vp"]),
    ("director", ["director", "head of", "principal", "chief of staff"]),
    ("manager", ["senior manager", "manager", "lead", "team lead", "supervisor", "superintendent"]),
    ("ic", ["engineer", "analyst", "coordinator", "associate", "specialist", "consultant", "advisor",
            "officer", "generalist", "recruiter", "designer", "developer", "scientist", "researcher",
            "executive", "assistant"]),
]

# Firmographic (v1) rules; also used for prospect reason codes.
SENIORITY_V1 = [
    ("c_suite", ["ceo", "cto", "coo", "cfo", "cpo", "cmo", "chro", "president", "founder", "co.founder",
                 "owner", "managing director", "executive director", "chief"]),
    ("vp", ["svp", "evp", "vice president", "vp"]),
    ("director", ["director", "head of", "principal"]),
    ("manager", ["senior manager", "manager", "team lead", "supervisor", "lead"]),
    ("ic", ["engineer", "analyst", "coordinator", "associate", "specialist", "consultant", "generalist",
            "recruiter", "designer", "developer", "scientist", "researcher", "assistant", "officer",
            "intern"]),
]

# Problem-fit (v2) rules: v1 with partner counted as an individual contributor.
SENIORITY_V2 = SENIORITY_V1[:4] + [("ic", SENIORITY_V1[4][1] + ["partner"])]

# Evaluation rules: a shorter vocabulary.
SENIORITY_EVAL = [
    ("c_suite", ["ceo", "cto", "coo", "cfo", "president", "founder", "managing director", "chief"]),
    ("vp", ["svp", "evp", "vice president", "vp"]),
    ("director", ["director", "head of", "principal"]),
    ("manager", ["manager", "team lead", "supervisor", "lead"]),
    ("ic", ["engineer", "analyst", "coordinator", "associate", "specialist", "consultant", "recruiter",
            "designer", "developer", "researcher", "assistant", "officer", "intern"]),
]

SENIORITY_RULES = {"base": SENIORITY_BASE, "v1": SENIORITY_V1, "v2": SENIORITY_V2, "eval": SENIORITY_EVAL}

# ---------------------------------------------------------------- industry groups
# Substring rules (regex fragments) of the lead feature table, in priority order.
INDUSTRY_GROUPS = [
    ("tech", ["software", "saas", "tech", "it service", "information technology", "cyber", "ai ", "data",
              "cloud", "developer"]),
    ("finance", ["financ", "bank", "insurance", "invest", "capital", "venture", "asset management", "account"]),
    ("healthcare", ["health", "medic", "pharma", "biotech", "hospital", "clinical"]),
    ("education", ["educat", "university", "school", "academ", "e-learning", "learning"]),
    ("media", ["media", "marketing", "advertis", "pr ", "public relation", "content", "broadcast", "audio",
               "video", "podcast"]),
    ("manufacturing", ["manufactur", "industrial", "engineer", "aerospace", "automotive", "hardware"]),
    ("retail", ["retail", "ecommerce", "e-commerce", "consumer", "fashion", "food"]),
    ("realestate", ["real estate", "property", "construction", "architecture"]),
    ("government", ["government", "public sector", "non.profit", "npo", "ngo", "association"]),
    ("hospitality", ["hotel", "hospitality", "travel", "tourism", "restaurant"]),
    ("consulting", ["consult", "professional service", "management"]),
]

# Prospect-scorer variant for reason codes: literal substrings, asset for asset management,
# no e-commerce or restaurant, and non.profit taken literally.
INDUSTRY_GROUPS_PROSPECT = [
    ("tech", ["software", "saas", "tech", "it service", "information technology", "cyber", "ai ", "data",
              "cloud", "developer"]),
    ("finance", ["financ", "bank", "insurance", "invest", "capital", "venture", "asset", "account"]),
    ("healthcare", ["health", "medic", "pharma", "biotech", "hospital", "clinical"]),
    ("education", ["educat", "university", "school", "academ", "e-learning", "learning"]),
    ("media", ["media", "marketing", "advertis", "pr ", "public relation", "content", "broadcast", "audio",
               "video", "podcast"]),
    ("manufacturing", ["manufactur", "industrial", "engineer", "aerospace", "automotive", "hardware"]),
    ("retail", ["retail", "ecommerce", "consumer", "fashion", "food"]),
    ("realestate", ["real estate", "property", "construction", "architecture"]),
    ("government", ["government", "public sector", "non.profit", "npo", "ngo", "association"]),
    ("hospitality", ["hotel", "hospitality", "travel", "tourism"]),
    ("consulting", ["consult", "professional service", "management"]),
]

# ---------------------------------------------------------------- regions
# Literal substrings of the trimmed, lower-cased region text, in priority order.
REGION_GROUPS = [
    ("north_america", ["us", "usa", "united states", "canada", "north america"]),
    ("europe", ["uk", "france", "germany", "spain", "italy", "netherlands", "europe", "eu ", "eur", "sweden",
                "denmark", "norway", "finland", "poland", "belgium", "austria", "switzerland"]),
    ("apac", ["australia", "new zealand", "apac", "asia", "japan", "singapore", "india", "china", "korea"]),
    ("latam", ["brazil", "mexico", "latam", "latin america", "colombia", "argentina", "chile"]),
    ("other", ["africa", "nigeria", "kenya", "south africa", "middle east", "uae", "saudi", "israel"]),
]

# ---------------------------------------------------------------- job function, industry type
# Whole-word rules of the problem-fit (v2) features.
JOB_FUNCTION_V2 = [
    ("hr_people", ["hr", "human resource", "people", "culture", "talent", "learning", "l&d",
                   "employee experience", "engagement", "org dev", "organizational", "workforce", "hrbp",
                   "people partner", "staff development", "diversity", "dei", "recruitment", "onboard"]),
    ("ops_it", ["it ", "information technology", "system", "infrastructure", "operations", "ops", "tech",
                "digital", "platform", "enterprise", "workplace tech", "internal tool", "it manager",
                "it director"]),
]
JOB_FUNCTION_EVAL = [
    ("hr_people", ["hr", "human resource", "people", "culture", "talent", "learning", "employee experience",
                   "engagement", "workforce", "hrbp", "diversity", "dei", "recruitment", "onboard"]),
    ("ops_it", ["it ", "information technology", "system", "infrastructure", "operations", "ops", "digital",
                "platform", "enterprise", "internal tool"]),
]

INDUSTRY_TYPE_V2 = [
    ("knowledge_intensive", ["financ", "bank", "insurance", "invest", "capital", "asset", "accounting", "audit",
                             "government", "public sector", "non.profit", "npo", "ngo", "association", "policy",
                             "consult", "professional service", "management consult", "advisory", "educat",
                             "university", "school", "academ", "e.learning", "training", "real estate",
                             "property", "construction", "architecture", "manufactur", "industrial",
                             "aerospace", "automotive", "legal", "law", "compliance", "regulatory",
                             "healthcare", "hospital", "clinic", "medic"]),
    ("social_first", ["social media", "entertainment", "gaming", "game", "media", "advertis",
                      "marketing agency", "creative agency", "influencer", "content creator"]),
    ("tech", ["software", "saas", "tech", "it service", "information technology", "cloud", "ai", "data"]),
]
INDUSTRY_TYPE_EVAL = [
    ("knowledge_intensive", ["financ", "bank", "insurance", "invest", "capital", "asset", "accounting", "audit",
                             "government", "public sector", "non.profit", "npo", "ngo", "consult",
                             "professional service", "educat", "university", "school", "real estate",
                             "manufactur", "legal", "law", "compliance", "healthcare", "hospital"]),
    ("tech", ["software", "saas", "tech", "it service", "information technology", "cloud", "ai ", "data"]),
]

# ---------------------------------------------------------------- size ranges
# Exact (trimmed, case-insensitive) size-range texts and the headcount they stand for.
SIZE_RANGES_EVAL = {"1-50": 25, "11-50": 30, "1-200": 100, "51-200": 125, "201-500": 350, "500-1000": 750,
                    "1000-5000": 2500, "1k+": 2500, "5000-10000": 7500, "10000+": 15000}
SIZE_RANGES_V2 = {**SIZE_RANGES_EVAL, "1001-5000": 2500}
SIZE_RANGES_BASE = {**SIZE_RANGES_V2, "1 - 50": 25, "51 - 200": 125, "201 - 500": 350, "501-1000": 750,
                    "10,000+": 15000}
SIZE_RANGES = {"base": SIZE_RANGES_BASE, "v2": SIZE_RANGES_V2, "eval": SIZE_RANGES_EVAL}

# Size buckets of the feature table: upper edges belong to the lower bucket.
SIZE_BUCKETS = [(50, "micro"), (200, "small"), (500, "mid"), (1000, "large"), (5000, "enterprise")]
# Churn-analysis size bands: edges belong to the upper band.
CHURN_SIZE_BANDS = [(50, "Micro"), (200, "Small"), (1500, "Mid"), (5000, "Large")]

# Declared category domains (indicator columns exist for every level).
DOMAINS = {
    "plat": ["both", "slack", "teams", "unknown"],
    "ind": ["consulting", "education", "finance", "government", "healthcare", "hospitality", "manufacturing",
            "media", "other", "realestate", "retail", "tech"],
    "reg": ["apac", "europe", "latam", "north_america", "other", "unknown"],
    "sen": ["c_suite", "director", "ic", "manager", "unknown", "vp"],
    "sz": ["enterprise", "large", "mega", "micro", "mid", "small", "unknown"],
    "stg": ["churned", "cold", "converted", "dead", "hot", "unknown", "warm"],
}
# Which feature-table column each indicator prefix encodes.
PREFIX_SOURCE = {"plat": "platform_clean", "ind": "industry_group", "reg": "region_clean",
                 "sen": "seniority_label", "sz": "size_bucket", "stg": "stage_bucket"}

OUTCOME_CLASSES = ["paying", "in_progress", "inactive", "canceled", "unknown"]


# ---------------------------------------------------------------- compilers
def word_pattern(terms: list[str]) -> str:
    """Whole-word alternation of regex fragments."""
    return r"\b(" + "|".join(terms) + r")\b"


def substring_pattern(terms: list[str]) -> str:
    return "(" + "|".join(terms) + ")"


def first_match(t: str, rules, default: str, mode: str = "word", null_label: str | None = None,
                blank_label: str | None = None) -> Column:
    """Label of the first rule whose term occurs in the SQL text `t` (already normalized).

    mode: "word" = whole-word regex, "substring" = regex substring, "literal" = plain
    substring containment. Compiled to one SQL CASE expression.
    """
    branches = []
    if null_label is not None:
        branches.append(f"WHEN {t} IS NULL THEN '{null_label}'")
    if blank_label is not None:
        branches.append(f"WHEN {t} = '' THEN '{blank_label}'")
    for label, terms in rules:
        if mode == "word":
            cond = f"{t} RLIKE {sql_str(word_pattern(terms))}"
        elif mode == "substring":
            cond = f"{t} RLIKE {sql_str(substring_pattern(terms))}"
        else:
            cond = " OR ".join(f"instr({t}, '{term}') > 0" for term in terms)
        branches.append(f"WHEN {cond} THEN '{label}'")
    return F.expr(f"CASE {' '.join(branches)} ELSE '{default}' END")


def seniority_label(title, rule_set: str = "base") -> Column:
    t = f"lower({strip_ws_sql(title)})"
    return first_match(t, SENIORITY_RULES[rule_set], "unknown", mode="word", null_label="unknown",
                       blank_label="unknown")


def seniority_score(label: Column) -> Column:
    return F.coalesce(F.element_at(_literal_map(SENIORITY_SCORES), label), F.lit(0)).cast("int")


def industry_group(industry, rules=INDUSTRY_GROUPS, mode: str = "substring") -> Column:
    return first_match(f"lower({sql_of(industry)})", rules, "other", mode=mode, null_label="other")


def platform_class(platform) -> Column:
    p = F.lower(col(platform))
    slack = F.instr(p, "slack") > 0
    teams = F.instr(p, "teams") > 0
    return (F.when(slack & teams, "both").when(slack, "slack").when(teams, "teams")
            .otherwise("unknown"))


def region_class(region) -> Column:
    r = f"lower({strip_ws_sql(region)})"
    return first_match(r, REGION_GROUPS, "unknown", mode="literal", null_label="unknown")


def job_function(title, rule_set: str = "v2") -> Column:
    rules = JOB_FUNCTION_V2 if rule_set == "v2" else JOB_FUNCTION_EVAL
    return first_match(f"lower({sql_of(title)})", rules, "other", mode="word", null_label="other")


def industry_type(industry, rule_set: str = "v2") -> Column:
    if rule_set == "v2":
        return first_match(f"lower({sql_of(industry)})", INDUSTRY_TYPE_V2, "other", mode="word", null_label="unknown")
    return first_match(f"lower({sql_of(industry)})", INDUSTRY_TYPE_EVAL, "other", mode="word", null_label="other")


def _literal_map(mapping: dict) -> Column:
    kv = []
    for k, v in mapping.items():
        kv += [F.lit(k), F.lit(v)]
    return F.create_map(*kv)


def plain_headcount(numeric) -> Column:
    """Headcount from a plain number in (0, 1e6), which may hold commas."""
    v = plain_number(F.regexp_replace(col(numeric), ",", ""))
    return F.when((v > 0) & (v < 1_000_000), v)


def company_size(numeric, size_range, preset: str = "base") -> Column:
    """Headcount: plain number in (0, 1e6), else the range lookup, else the range's first number."""
    direct = plain_headcount(numeric)
    key = F.lower(strip_ws(size_range))
    mapped = F.element_at(_literal_map({k.lower(): float(m) for k, m in SIZE_RANGES[preset].items()}), key)
    return F.coalesce(direct, mapped, first_number(size_range)).cast("double")


def size_bucket(size) -> Column:
    s = col(size)
    expr = F.when(s.isNull(), "unknown")
    for edge, label in SIZE_BUCKETS:
        expr = expr.when(s <= edge, label)
    return expr.otherwise("mega")


def churn_size_band(size) -> Column:
    s = col(size)
    expr = F.when(s.isNull(), "Unknown")
    for edge, label in CHURN_SIZE_BANDS:
        expr = expr.when(s < edge, label)
    return expr.otherwise("Mega")


def stage_bucket(score) -> Column:
    s = col(score)
    return (F.when(s.isNull(), "unknown").when(s < 0, "churned").when(s == 0, "dead").when(s < 6, "cold")
            .when(s < 8, "warm").when(s < 92, "hot").otherwise("converted"))


def icp_tier(score, low_label: str = "Not ICP") -> Column:
    s = col(score)
    return (F.when(s.isNull(), F.lit(None).cast("string")).when(s >= 75, "Strong ICP")
            .when(s >= 55, "Likely ICP").when(s >= 35, "Weak ICP").otherwise(low_label))


def lead_tier(score) -> Column:
    s = col(score)
    return (F.when(s.isNull(), F.lit(None).cast("string")).when(s >= 80, "Hot").when(s >= 60, "Warm")
            .when(s >= 40, "Lukewarm").when(s >= 20, "Cold").otherwise("Disqualified"))


def lift_band(lift) -> Column:
    x = col(lift)
    return F.when(x >= 2.5, "strong").when(x >= 1.5, "good").when(x >= 0.8, "neutral").otherwise("weak")


ICP_TIERS = ["Strong ICP", "Likely ICP", "Weak ICP", "Not ICP"]
LEAD_TIERS = ["Hot", "Warm", "Lukewarm", "Cold", "Disqualified"]

