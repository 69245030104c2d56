"""Hand-written sentences that share no template with the PII detector's training data.

All names, addresses and numbers are fictitious. Spans that should be redacted are enclosed in « and ».
"""

ANNOTATED_SENTENCES = """
You can reach me on «020 7946 0958» after six.
Her number is «415 555 0132», but she rarely picks up.
Phone: «555-0100» or «555-0199»
If the boiler fails again, ring the caretaker («0161 496 0754») before you touch anything.
The clinic's helpline, «0808 157 0192», is staffed overnight.
Text STOP to «07700 900461» and we will leave you alone.
Lost dog, answers to Biscuit. «312-555-0148». Reward.
Priya Natarajan | Accounts | «(646) 555-0177» | third floor
He scribbled «202.555.0116» on a napkin and slid it over.
For bookings dial «5550 1234» during office hours.
Vous pouvez me joindre au «06 39 98 12 34» jusqu'à vendredi.
Sie erreichen uns werktags unter «030 23125 456».
Para más información llame al «912 345 678» por la mañana.
WhatsApp only, please: «0491 570 156»
Our landline «01632 960983» has been out since the storm.
Contact Theo at «6175550123» about the spare keys.
Send a fax to «555 0142», «555 0143» or «555 0187» by Friday.
The toll-free line «1-888-555-0164» closes at eight.
She asked me to write to «marta(at)example.org» instead.
CVs should go to «jobs [at] example [dot] net» by Monday.
Try «j.doe at example dot com» if the form is down.
Grüße, «jürgen.weiß@example.de»
The attacker connected from «203[.]0[.]113[.]45» twice that night.
My router hands out «2001:db8:85a3:0:0:8a2e:370:7334» to the printer.
The receipt shows Amex «3714 496353 98431» in full, which is careless.
He read out his card, «4012 8888 8888 1882», one digit wrong.
Scores were 250-300-1200 across the three rounds.
The treaty held from 1648-1789 with few breaks.
Roughly 12 500 000 people live in the delta.
The next meeting falls on 14/03/2026, weather permitting.
Your reference is 4471-2290-118; quote it in any reply.
Part number 0445 110 376 fits the older engine.
The constant is about 6.6743015 in those units.
We shipped build 10.0.19045.3803 last Tuesday.
See pages 1123-1147 for the proof.
The log ends at 23:59:58 with no error.
ISBN 978-0-306-40615-7 is out of print.
The lottery drew 4 11 23 35 42 49 on Saturday.
Revenue rose to 48.250.000 € in the second half.
Patent 7654321 expired years ago.
The epoch value 1718203945 is in June.
Save it as logo@2x.png for sharp screens.
They sold 40 @ 12.75 before the close.
The station lies at 48.858370, 2.294481 on the map.
Sizes 200-400-8000 are back in stock.
The adapter's MAC is 3c:22:fb:91:0a:7e, printed underneath.
Call it a draw: the match on 2024-11-02 was abandoned.
""".strip().splitlines()
