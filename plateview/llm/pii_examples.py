"""A small labelled table of personal data in the forms that people write and fixed patterns miss.

All names, numbers and addresses are invented. ``[kind|...]`` marks a span.
"""

from __future__ import annotations

import re

EXAMPLES = """
Please call [phone|030 555 0142] after six, room 12 is free.
You can reach the office under [phone|(212) 555-0187] on weekdays.
Tel. [phone|0171 5550 163], fax on request.
My new number is [phone|555-0119-22] since May 2021.
Ring [phone|020 7946 0958] and ask for Tom, he has 3 tickets.
Phone: [phone|212.555.0136] or come to 14 Mill Lane.
Mobile [phone|0151 5550 1234], please text first.
The hotline [phone|0800 555 0199] is open from 9 to 17.
Call us at [phone|(030) 555 01 88] before 10 January.
Dial [phone|617-555-0123] for the night desk.
Send it to [email|lena.roth@mailhost] by Friday.
Write to [email|tom_b@intranet] or ask at desk 4.
Her address is [email|info@küche.example] and has been since 2019.
Contact [email|jörg@post.example] about item 77.
The account [email|root@buildserver] sent 15 messages.
The server at [ip|10.0.0.300] does not answer since 8 May.
Host [ip|192.168.7.256] was listed 3 times.
Traffic from [ip|2001:db8::8a2e:370:7334] was blocked at 12:30.
Connect to [ip|fe80::1ff:fe23:4567:890a] on port 22.
The card [card|4111-1111-1111-1112] was declined on 3 June.
Card number [card|5500 0000 0000 0005] expires 12/27.
He paid with [card|3400 000000 00009] for 2 nights.
Use [card|4000.0012.3456.7899] for the test order 118.
In 2024 we sold 3 000 boxes and 1 200 lamps in 14 towns.
Chapter 4.2.1 has 30 pages, chapter 4.2.2 only 12.
The match ended 3-2 after 120 minutes on 12-05-2023.
Version 2.10.4 needs 16 GB and 4 cores.
Between 1914 and 1918 the town lost 2 500 people.
Add 250 g of flour, 3 eggs and 125 ml of milk.
Invoice 2023-000417 over 1,250.00 is due on 01.02.2024.
The order 8800123456 has 12 items of 0.75 kg.
The film runs 98 minutes and cost 4.5 million.
Follow us @townhall for news on 1 May.
Population rose from 120,345 to 131,002 in 10 years.
See table 3, row 17, and figure 12 on page 208.
The train leaves at 10:45 from platform 9 and arrives at 13:20.
"""

_MARKED = re.compile(r"\[(\w+)\|([^\]]*)\]")


def examples_with_spans() -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Each text of the table with its spans ``(kind, start, end)``."""
    found = []
    for line in EXAMPLES.strip().split("\n"):
        text, spans, done = "", [], 0
        for mark in _MARKED.finditer(line):
            text += line[done : mark.start()]
            spans.append((mark[1], len(text), len(text) + len(mark[2])))
            text, done = text + mark[2], mark.end()
        found.append((text + line[done:], spans))
    return found
