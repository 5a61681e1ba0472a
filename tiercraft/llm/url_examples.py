"""A small table of labelled web addresses, made up from words of good and bad sites."""

from __future__ import annotations

from itertools import product

_BAD = ("casino poker bets betting jackpot slots lottery gamble pills pharmacy viagra meds adult porn xxx sex escort "
        "webcam ads adserver tracker clicks popups spam replica payday loans torrent warez crack").split()
_LURES = "cheap free online best live top bonus hot vip deals".split()
_GOOD = ("news times journal university college school library museum science research health garden travel recipes "
         "cooking music film history weather sports city council forum docs wiki books art photo family community "
         "church hospital law energy water transport rail insurance software code data project team club house street "
         "green river mountain theatre nature").split()
_COMPANIONS = "the daily world local open north my city post centre".split()
_PREFIXES = ("", "www.", "m.", "blog.")
_ENDINGS = ("com", "org", "net")
_PATHS = ("/", "/en/1204", "/de/77.html", "/fr/3051/", "/es/846", "/about")


def example_urls() -> list[tuple[str, int]]:
    """Addresses with 1 for sites to block and 0 for others, alike in everything but the site's words."""
    hosts = [
        (form.format(a, b), blocked)
        for words, others, blocked in ((_BAD, _LURES, 1), (_GOOD, _COMPANIONS, 0))
        for (a, b), form in product(product(words, others), ("{0}-{1}", "{1}-{0}", "{0}{1}", "{1}{0}"))
    ]
    hosts += [(f"{a}{b}", 0) for a, b in product(_GOOD, _GOOD) if a != b]
    return [
        (f"https://{_PREFIXES[i % 4]}{host}.{_ENDINGS[i % 3]}{_PATHS[i % 6 - i // 12 % 6]}", blocked)
        for i, (host, blocked) in enumerate(hosts)
    ]
