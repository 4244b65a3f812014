"""Small input tables with malformed values, ties and duplicates. All values are synthetic."""

import random
from datetime import UTC, datetime

from bidsift.sources.schemas import BID_REQUESTS

IP_ADDRESSES = [
    *(
        "10.1.2.3",
        "172.16.0.1",
        "172.32.0.1",
        "192.168.7.7",
        "169.254.0.9",
        "203.0.113.5",
        "240.0.0.1",
        "0.0.0.0",
    ),
    *(
        None,
        "",
        "10.2.3",
        "::1",
        " 10 . 2.3.4 ",
        "+7.-0.007.300",
        "1.2.3.4.5",
        "10..3.4",
        "1.2.3.4:80",
        "1.2.3.4\n",
    ),
    *(
        "2147483647.2147483648.-2147483648.1",
        "\t1.2.3.4",
        "1e2.0x1.١.4",
        "- 1.+.-.4",
        "000000000000224.1.1.1",
    ),
]
URLS = [
    *(
        "https://www.my-site.example/home/a1?x=2#top",
        "HTTP://news.site.co.test:8080",
        "https://a.test/p;v=1?q=a b",
    ),
    *(
        "https://a.test/p;v=1/Home?#",
        "localhost/x",
        "//www.b.test",
        "ftp://user:word@c.test:21/;",
        "www",
        "http://www",
    ),
    *(
        None,
        "",
        " ",
        " \x01\thttps://d.te\nst/²³¹٣½",
        "mailto:someone@e.test",
        "1http://f.test",
        "http://.",
        "?a#b?c",
    ),
    *(
        "https://g.test#?x",
        "https://é.test/😀;;",
        "http:///x;y",
        "https://h.test/ ?\x85",
        "http://i.test/" + "-" * 5000,
    ),
]
KEYWORDS = [
    *(
        "Heart|care|heart",
        "heart CARE",
        "skin care|B12",
        "Café|CAFÉ|naïve",
        "kg/m²|½½|a_b|5 µg",
        "straße|ǅǅ|𝒜𝒜|ＡＡ",
    ),
    *(
        None,
        "",
        "|",
        "a|b",
        "q&a|x-ray|x ray",
        "id|os|le",
        "|".join(f"word{number % 300}" for number in range(900)),
    ),
]
USER_AGENTS = [
    *("Webago (Pom; Tuxel) Quarzo/1 Mobile", "Webago (Pad; Casement) Quarzo/22"),
    *("Crawlbot/1", "Webago (Q$1\\b; Tuxel)"),
    *(
        None,
        "",
        " ",
        "quarzo/1",
        "Quarzo/1\r Mobile",
        "Quarzo/1\n Mobile",
        "Webago (; ${x} 'Tuxel')",
        "x" * 3000,
    ),
]
AGENT_RULES = [
    ("device", 20, r"\(([^;]*);", "$1 and $1", None, "$1"),
    ("device", -3, "[Bb]ot/", "Spider$1", "Spider", None),
    ("device", 10, r"\((Pom)?(Pad)?;", "Pom'$1'", "${env:HOME}", "\\$1"),
    ("os", 1, "Tuxel|Casement", "Any"),
    ("os", 2, "Tuxel", "Shadowed"),
    ("os", 3, "^ $", "Blank"),
    ("browser", 1, "Quarzo/[0-9]+.* Mobile", "Quarzo Mobile"),
    ("browser", 2, "Quarzo/([0-9]+)", "Quarzo $1"),
]
SPECIALTIES = [
    *(
        ("H1", "Heart"),
        ("H2", "Heart"),
        ("S1", 'Skin, "deep"'),
        ("E1", "éclat"),
        ("Z1", " zone "),
        ("R1", "Rare"),
    ),
    *(("N1", None), ("B1", ""), ("O1", "Others"), ("U1", "Unknown")),
]
CLASSES = ["Heart", 'Skin, "deep"', "éclat", " zone ", ""]


def _generate_request(
    rng: random.Random, id_: int, n_users: int, n_levels: int
) -> dict:
    def biased_choice(common, *rare):
        return common if rng.random() < 0.6 else rng.choice(rare)

    level = rng.randrange(n_levels)
    user = rng.choice(
        ["shared", f"user{rng.randrange(n_users)}", f"user{rng.randrange(n_users)}"]
    )
    return {
        "id": id_,
        "devicetype": rng.choice(["Mobile", "Desktop", "Unknown", "unknown", "", None]),
        "platform_id": biased_choice(2, -1, 2**40, level, None),
        "bidrequestip": biased_choice(f"198.51.{level}.7", *IP_ADDRESSES),
        "userplatformuid": biased_choice(
            user, user, user, None, "Unidentified", "", "Shared", "unidentified"
        ),
        "usercity": biased_choice(
            f"Town {level}", "São, X", "Unknown", "Others", "", " ", None
        ),
        "userzipcode": biased_choice(
            f"{level}.0", "02139", "2139.0", "2139", ".0", "1-2", "Unknown", "", None
        ),
        "useragent": biased_choice(USER_AGENTS[0], *USER_AGENTS),
        "platformtype": rng.choice(
            ["Online Medical Journal", "Online Learning Portal ", "Forum", None]
        ),
        "channeltype": None,
        "url": biased_choice(
            rng.choice(URLS), f"https://www.site{level}.example/{id_}"
        ),
        "keywords": biased_choice(rng.choice(KEYWORDS), f"topic{level}|care"),
    }


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    def make_record(id_="7", platform="2", city="Town", label="1"):
        return f'{id_},Mobile,{platform},10.0.0.1,NA,{city},2139.0,null, n/a,,"","nan",H1,{label}'

    header = ",".join(BID_REQUESTS.names).upper()
    cities = [
        '"São, ""X"""',
        'a"b',
        '"open',
        '"a"b',
        '"a""',
        "back\\",
        '"\\"',
        ' "a"',
        "\x85\xa0ÿ",
        '""""',
        "a,b",
    ]
    records = [
        *(
            make_record(str(8 + index), city=city)
            for index, city in enumerate([*cities, '"' + 'ab""' * 5000 + '"'])
        ),
        *(
            make_record(id_)
            for id_ in [
                "7.0",
                '"7"',
                "007",
                "7.00",
                "-7",
                " 7",
                "",
                "NA",
                "9" * 18,
                "9" * 19,
                "²",
            ]
        ),
        *(
            make_record(label=label)
            for label in ["0", "1.0", "", "2", "01", "yes", "9" * 18, '"1', '"0.0"']
        ),
        *(make_record(platform=platform) for platform in ["", "x", "3.0", "3.5"]),
        *(
            "",
            " ",
            header,
            "7,Mobile",
            "," * 13,
            make_record() + ",",
            make_record() + ',"',
        ),
    ]
    lines = []
    for file_index, day in enumerate([3, 1, 3, 2, 1, 2]):
        body = rng.sample(records, len(records)) if file_index < 5 else []
        exported_at = datetime(2024, 3, day, tzinfo=UTC)
        for line_no, text in enumerate([header, *body], 1):
            lines.append(
                (f"f{file_index}.csv", exported_at, line_no, text.encode("latin-1"))
            )
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _sample_with_duplicates(rng: random.Random, rows: list) -> list:
    sampled = [row for row in rows if rng.random() < 0.85]
    return sampled + rng.sample(sampled, len(sampled) // 5)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    taxonomy_codes = (
        [None] * 20
        + ["H1", "H2", "S1", "E1", "Z1"] * 4
        + ["N1", "B1", "O1", "U1", "h1", "H1 ", ""]
    )
    labelled_requests = [
        _generate_request(rng, id_, n_users=250, n_levels=200)
        | {
            "taxonomy": "R1" if id_ % 300 == 0 else rng.choice(taxonomy_codes),
            "is_hcp": rng.choice([0] * 8 + [1, 1, None]),
        }
        for id_ in [*range(-5, 1200), 2**62]
    ]
    users = ["shared", "user1", "user2", "stranger", "", "Unidentified", None]
    audit_values = [users, [*range(5), None], [0, 0, 1, None], [*CLASSES, "New", None]]
    audit_requests = [(id_, *map(rng.choice, audit_values)) for id_ in range(5, 120)]

    def generate_binary_score(model: str) -> tuple:
        probability = rng.choice(
            [0.0, 0.12345, 0.3, 0.5, 0.5, 0.7, 0.50005, 1.0, rng.random(), None]
        )
        margin = rng.choice([-2.5, -0.0, 0.0, 0.25, 3.0, None])
        return {"margin": (None, margin), "mixed": (probability, margin)}.get(
            model, (probability, None)
        )

    models = ["a", "B", "c'd", "é", "margin", "mixed"]
    binary_scores = [
        (id_, model, *generate_binary_score(model))
        for id_ in range(110)
        for model in models
    ]
    binary_scores += [
        (1, "unaudited", 0.9, None),
        (20, "once", 0.2, None),
        (21, "silent", None, None),
    ]
    multiclass_scores = [
        (
            id_,
            model,
            class_name,
            rng.choice([0.0, 0.1, 0.2, 0.3, 0.3, 0.44445, rng.random()]),
        )
        for id_ in range(90)
        for model in models
        for class_name in rng.sample(CLASSES, rng.randrange(4))
    ]
    multiclass_scores += [
        (1, "a", "Never audited", 0.5),
        (2, "unaudited", "Heart", 1.0),
    ] * 3

    return {
        "bid_requests": labelled_requests,
        "scoring_requests": [
            _generate_request(rng, id_, n_users=500, n_levels=300)
            for id_ in range(1000, 1300)
        ],
        "request_csv_lines": _generate_csv_lines(rng),
        "specialties": SPECIALTIES,
        "agent_rules": AGENT_RULES,
        "audit_requests": audit_requests,
        "hcp_scores": _sample_with_duplicates(rng, binary_scores),
        "specialty_scores": _sample_with_duplicates(rng, multiclass_scores),
    }
