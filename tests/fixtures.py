"""A small day of feeds for exact tests.

Every name, phone, address and store below is made up for the tests.
"""

_LINES = {
    "country_feed": ["US, United States", "NO,  Norway", "UK, Britain", "POL, Poland"],
    "customer_feed": [
        "Okan, Yildiz, UK, Hull, Dock Rd 9, 0148 22 10",
        "Mara, Petrov, POL, Lodz, Piotrkowska 77, 042-551",
        "Theo, Yildiz, US, Reno, 3rd St, 01482210",
        "Ines, Duarte, PT, Faro, Rua 8, 289 700",
        "Noor, Haddad, us, Mesa, Elm 2, 480 1",
        "Per, Lund, , Oslo, Gata 1, 22 33",
        "Wes, Cole, US, Bend, Pine 6, 541 77",
    ],
    "store_feed": ["H7, Harbour", "H8, Harbour", "K1,  Kiosk", "M3, Market"],
    "discount_feed": ["GBP, 1.5", "SEK, 7", "TRY, 12"],
    "sale_feed": [
        "Yildiz, 01482210, H7, tea, s1, 3, 2.25, 0.00, GBP",
        "Yildiz, 014 82210, H8, cup, s2, 1, 9.99, 0.50, TRY",
        "Yildiz, 01482210, K1, gum, s3, 2, 0.80, 0.00, SEK",
        "Cole, 54177, Z9, hat, s4, 1, 15.00, 0.00, SEK",
        "Cole, 54177, M3, bag, s5, 1, 31.00, 2.00, GBP",
        "Duarte, 289700, K1, pen, s6, 5, 1.10, 0.00, EUR",
        "cole, 54177, M3, mug, s7, 1, 4.00, 0.00, GBP",
        "Lund, 2233, K1, map, s8, 1, 6.50, 0.00, SEK",
        "Yildiz, 01482210, K1, jam, s9, 1, 3.10, 0.00,",
        "Abadi, 777, M3, oil, s10, 4, 12.00, 0.00, TRY",
    ],
}


def shop_day() -> dict[str, list[str]]:
    return {feed: list(lines) for feed, lines in _LINES.items()}
