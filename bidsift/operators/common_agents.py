"""Default user-agent rules for common devices, operating systems and browsers, used when none are supplied.

Rare user agents are classified as 'Other'. `AgentRules.coverage` shows how much traffic this affects.
"""

from bidsift.operators.agents import AgentRule, AgentRules

# Per facet, in order of precedence: pattern, family and, for devices, brand and model.
_RULES = {
    "device": [
        (r"(?i:bot/|spider|crawler)", "Spider", "Spider", "Desktop"),
        (r"\((iPhone|iPad|iPod)", "$1", "Apple", "$1"),
        (r"; (?:SAMSUNG )?((?:SM|GT)-[A-Z0-9]+)", "Samsung $1", "Samsung", "$1"),
        (r"; (Pixel[^;)]*?)(?: Build|[;)])", "$1", "Google", "$1"),
        (r"; ([Mm]oto[^;]*?)(?: Build|\) Apple)", "$1", "Motorola", "$1"),
        (r"; (L[GM]-[A-Z0-9]+)", "$1", "LG", "$1"),
        (r"; (KF[A-Z]{2,6})\b", "Kindle", "Amazon", "Kindle"),
        (
            r"Android [0-9.]+; (?:Mobile|Tablet);",
            "Generic Smartphone",
            "Generic",
            "Smartphone",
        ),
        (r"Android [0-9.]+; ([^;)]+?)(?: Build|[;)])", "$1", "Generic_Android", "$1"),
        (r"Macintosh", "Mac", "Apple", "Mac"),
    ],
    "os": [
        (r"Windows Phone", "Windows Phone"),
        (r"Windows", "Windows"),
        (r"Android", "Android"),
        (r"iPhone|iPad|iPod", "iOS"),
        (r"Mac OS X", "Mac OS X"),
        (r"CrOS", "Chrome OS"),
        (r"(Ubuntu|Fedora)", "$1"),
        (r"Linux", "Linux"),
    ],
    "browser": [
        (r"\b([A-Za-z]+[Bb]ot)/[0-9]", "$1"),
        (r"FBAN/|FB_IAB/", "Facebook"),
        (r"(Instagram|Pinterest|LinkedIn)", "$1"),
        (r"GSA/", "Google"),
        (r"Edg(?:A|iOS)/", "Edge Mobile"),
        (r"Edge?/", "Edge"),
        (r"OPR/", "Opera"),
        (r"SamsungBrowser/", "Samsung Internet"),
        (r"Silk/", "Amazon Silk"),
        (r"CriOS/", "Chrome Mobile iOS"),
        (r"FxiOS/", "Firefox iOS"),
        (r"; wv\).*Chrome/", "Chrome Mobile WebView"),
        (r"Chrome/[0-9.]+ Mobile", "Chrome Mobile"),
        (r"(HeadlessChrome|Chrome)/", "$1"),
        (r"Mobile;.*Firefox/", "Firefox Mobile"),
        (r"Firefox/", "Firefox"),
        (r"Mobile.* Safari/", "Mobile Safari"),
        (r"iPhone|iPad|iPod", "Mobile Safari UI/WKWebView"),
        (r"Safari/", "Safari"),
        (r"MSIE |Trident/", "IE"),
    ],
}

COMMON_AGENT_RULES = AgentRules(
    AgentRule(facet, 10 * position, *rule)
    for facet, rules in _RULES.items()
    for position, rule in enumerate(rules, 1)
)
