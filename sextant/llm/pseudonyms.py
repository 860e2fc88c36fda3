"""Replace personal data by consistent made-up values.

An entity is always replaced by the same surrogate, so references within and
across documents stay intact, and different entities get different ones.  A
surrogate has the kind and format of what it replaces: signs keep their places,
letters their script and case, given names their gender, card numbers a valid
check digit.  Without the key, the originals can't be found again.

A person is a listed given name with another name, any name before a listed
surname or after a title, or a given name alone where the words around it speak of
a person.  Names with a word for a place or a body, such as River, are left alone.
In the same text, a surname or given name alone stands for the person named in full.
Numbers that carry check digits count, and stay valid, by these.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.llm.tables import column, map_arrow, row_key, saved
from sextant.sources.tables import read_table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "access_key": r"(?<!\w)(?:(?:AKIA|ASIA)[A-Z\d]{16}|gh[opsu]_[A-Za-z\d]{36}|xox[abp]-[\w-]{10,}|AIza[\w-]{35}|sk_live_[A-Za-z\d]{24,})(?![\w-])",
    "social_security": r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])",
    "device": r"(?<![\w:-])(?:[\dA-Fa-f]{2}:){5}[\dA-Fa-f]{2}(?![\w:-])",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z])",
    "card": r"(?<!\d)\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}(?!\d)",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:(?:[ .-]?\d{2}){4}|(?:[ .-]?\d{3,4}){2})(?!\d)"
    r"|(?<!\d)(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}(?!\d)"
    r"|(?<![\d.])(?:\([2-9]\d\d\)[ .-]?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}(?!\d|\.\d)",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1[0-9]\d|[1-9]?\d)(?![\d]|\.\d)",
}
#: What may be a bank account number or an IPv6 address; a check decides.
_ACCOUNT = re.compile(r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?!\w)")
_IPV6 = re.compile(r"(?<![\w:.])(?:[\dA-Fa-f]{1,4}|:)(?::[\dA-Fa-f]{0,4}){2,7}(?![\w:])")
#: A text with an IPv6 address has this or two colons in a row.
_COLONS = re.compile(r":[\dA-Fa-f]{1,4}:")
#: The fixed beginning of an access key.
_KEY_START = re.compile(r"AKIA|ASIA|gh._|xox.-|AIza|sk_live_")

#: Given names by gender and script.
NAMES = {
    "female latin": "Abigail Adriana Agnes Alejandra Alexandra Alice Alicia Alison Amanda Amber Amelia Amy Ana Andrea Angela Anita Anja Ann Anna Anne "
    "Annette Antonia Ashley Astrid Audrey Barbara Beatrice Beatriz Bettina Betty Beverly Birgit Brenda Camille Carla Carmen Carol Caroline Catherine "
    "Cécile Céline Charlotte Chantal Cheryl Chloe Chloé Christina Christine Cindy Claire Clara Claudia Cristina Cynthia Danielle Deborah Debra Denise "
    "Diana Diane Donna Doris Dorothy Edith Eileen Elena Elisa Elisabeth Elizabeth Élodie Ellen Emily Emma Erika Esther Eva Evelyn Fatima Fiona "
    "Florence Frances Françoise Franziska Gabriela Gabriele Gisela Gloria Grace Hannah Heather Heidi Heike Helen Helena Helga Hélène Ingrid Irene Isabel "
    "Isabella Isabelle Jacqueline Jana Jane Janet Janice Jean Jeanne Jennifer Jessica Joan Joanna Josefina Joyce Juana Judith Judy Julia Julie Juliette "
    "Karen Karin Katharina Katherine Kathleen Katrin Kelly Kimberly Kristina Laura Lauren Leila Lena Leslie Linda Lisa Lucía Lucy Luisa Madison Manon "
    "Margaret Margarita María Maria Marie Marilyn Marina Marion Martha Martina Mary Mathilde Megan Melissa Mercedes Michelle Monica Monika Nadia Nancy "
    "Natalia Natalie Nathalie Nicole Nina Nora Olga Olivia Pamela Patricia Paula Petra Pilar Priya Rachel Rebecca Renate Rita Rosa Rosario Ruth Sabine "
    "Samantha Sandra Sara Sarah Sharon Shirley Silvia Simone Sofia Sofía Sonia Sophia Sophie Stefanie Stephanie Susan Susanne Sylvie Tanja Teresa "
    "Theresa Tina Ursula Ute Valentina Valérie Vanessa Verónica Victoria Virginia Wendy Yolanda Yvonne Zoe",
    "male latin": "Aaron Abdul Adam Adrian Ahmed Alain Alan Albert Alberto Alejandro Alex Alexander Alfred Ali Andreas Andrés Andrew Ángel Anthony Antoine "
    "Antonio Arjun Arthur Benjamin Bernard Bernd Bill Bob Brandon Brian Bruce Bruno Carl Carlos Charles Christian Christopher Claude Craig Daniel David "
    "Dennis Diego Dieter Donald Douglas Dylan Edward Eduardo Emmanuel Enrique Eric Ernst Ethan Étienne Eugene Felix Fernando Francisco François Frank Franz "
    "Frédéric Friedrich Gabriel Gary George Georg Gerald Gérard Gerhard Giovanni Gregory Guillaume Günter Hans Harold Harry Hassan Heinrich Heinz Helmut "
    "Henri Henry Herbert Horst Hugo Ian Ibrahim Ignacio Jack Jacob Jacques Jaime James Jan Jason Javier Jeffrey Jeremy Jerry Jesús Jim Joe Johann John "
    "Johannes Jonas Jonathan Jordan Jorge José Jose Joseph Joshua Juan Julien Jürgen Justin Karl Keith Kenneth Kevin Klaus Kurt Kyle Larry Laurent Lawrence "
    "Leon Liam Logan Louis Lucas Luca Luis Lukas Manfred Manuel Marc Marco Marcel Mario Mark Markus Martin Matthew Matthias Max Michael Michel Miguel "
    "Mohamed Mohammed Muhammad Nathan Nicholas Nicolas Noah Olivier Omar Oscar Otto Pablo Pascal Patrick Paul Pedro Peter Philip Philippe Pierre Rafael "
    "Rahul Ralph Ramón Randy Raymond René Ricardo Richard Robert Roberto Roger Roland Ronald Roy Russell Ryan Samuel Santiago Scott Sean Sebastian Sergio "
    "Simon Stefan Stephen Steve Steven Terry Théo Thierry Thomas Tim Timothy Tobias Tom Tyler Uwe Vicente Victor Vincent Walter Wayne Werner William "
    "Wolfgang Xavier Yusuf Yves Zachary",
    "female cyrillic": "Александра Алина Алла Анастасия Анна Валентина Валерия Вера Вероника Виктория Галина Дарья Евгения Екатерина Елена Елизавета Жанна "
    "Зинаида Зоя Инна Ирина Кристина Ксения Лариса Лидия Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана Ольга Полина Раиса Светлана "
    "София Тамара Татьяна Ульяна Юлия Яна",
    "male cyrillic": "Александр Алексей Анатолий Андрей Антон Аркадий Артём Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав Вячеслав "
    "Геннадий Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Леонид Максим Михаил Никита Николай Олег Павел Пётр Роман "
    "Семён Сергей Станислав Степан Фёдор Юрий Ярослав",
    "female greek": "Αγγελική Άννα Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Κατερίνα Μαρία Σοφία",
    "male greek": "Αντώνης Βασίλης Γιάννης Γιώργος Δημήτρης Ιωάννης Κώστας Μιχάλης Νίκος Παναγιώτης",
}
#: Frequent surnames of many countries that are no ordinary words; they make the capitalised word before them a name.
SURNAMES = set(
    "Adeyemi Ahmed Allen Anderson Andersson Bakker Banerjee Becker Campbell Castillo Chen Chowdhury Clark Cohen Davies Davis Diaz Dubois "
    "Edwards Evans Fernandez Ferrari Ferreira Fischer Garcia García Gomez Gonzalez González Gupta Hansen Harris Hernandez Hernández Hoffmann "
    "Huang Hughes Hussain Hussein Ivanov Ivanova Jackson Jansen Johansson Johnson Jones Kaya Khan Kim Kowalski Kumar Larsen Lee Lewis Li Lin Liu Lopez López "
    "Martinez Martínez Mensah Meyer Miller Mitchell Moore Morales Moreau Morris Murphy Müller Nakamura Nelson Nguyen Nielsen Novák Nowak Okafor Okeke Okonkwo "
    "Olsen Papadopoulos Patel Pereira Perez Pérez Petrov Petrova Phillips Ramirez Ramírez Ramos Reddy Reyes Rivera Roberts Robinson Rodriguez Rodríguez "
    "Rossi Russo Sanchez Sánchez Santos Sato Schmidt Schneider Schulz Scott Sharma Silva Singh Smirnov Smith Suzuki Takahashi Tanaka Taylor Thomas Thompson "
    "Torres Tran Turner Wagner Walker Wang Watanabe Weber Williams Wilson Wong Wright Wu Xu Yamamoto Yang Yilmaz Zhang Zhao Zhou".split()
)
#: Chinese surnames of one sign.
HAN_SURNAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗高郑梁谢宋唐许韩冯邓曹彭曾肖田董袁潘蒋蔡余杜叶程苏魏吕丁任沈姚卢姜崔钟谭陆汪范金石廖贾夏韦付方白邹孟熊秦邱江尹薛闫段雷侯龙史陶黎贺顾毛郝龚邵万钱严覃武戴莫孔向汤張劉陳楊黃趙吳孫馬鄭"
#: Words that make the names before them a place, a body or a work.
_NOT_PERSONS = set(
    "River Falls Lake Creek Bay Beach Island Islands Mountain Mountains Mount Valley Canyon Hills Forest Desert Garden Gardens Street Road Avenue "
    "Boulevard Square Bridge Station Airport Harbour Harbor County City Town Village District Province State Territory University College School "
    "Academy Institute Hospital Clinic Church Cathedral Museum Library Theatre Theater Hotel Stadium Arena Tower Palace House Bank Inc Ltd LLC Corp "
    "Company Group Foundation Association Society Club Party Prize Award Cup Act Theorem Effect".split()
)
#: Words before the name of a place.
_PLACE_OPENERS = set("San Santa Santo São Saint St New Los Las Fort Port Mount Lake Cape North South East West Upper Lower".split())
#: Capitalised words that begin a sentence but no name.
_SENTENCE_OPENERS = set(
    "A After Also Although An And As At Because Before Both But By Dear Even Finally For Friday From He Hello Her Here Hey Hi His However If In Instead It "
    "Later Maybe Meanwhile Monday My No Not Now Of On Only Or Our Perhaps Saturday She Since So Sometimes Sunday Thanks That The Their Then There These They "
    "This Those Thursday To Today Tomorrow Tuesday Until We Wednesday What When Where Whether While Who Why With Yes Yesterday Yet You Your".split()
)
#: What is said before and after a given name that stands alone.
_PRESENTED = re.compile(
    r"\b(?:named|name is|i am|i['’]m|wife|husband|son|daughter|sister|brother|mother|father|aunt|uncle|friend|colleague|regards|sincerely|thanks|dear|hi|hello|hey)[,:]?\s\Z",
    re.I,
)
_SPEAKS = re.compile(
    r"\s(?:said|says|asked|asks|told|tells|wrote|writes|replied|replies|answered|explained|smiled|laughed|nodded|lives|thinks|thought|felt|knew)\b"
    r"|['’]s\s(?:e-?mail|phone|number|address|birthday|wife|husband|son|daughter|mother|father|sister|brother|friend)\b"
)
_GIVEN = {name: group.split() for group in NAMES.values() for name in group.split()}
_FIND = re.compile("|".join(f"(?P<{kind}>{p.replace(chr(92) + '1', '(?P=gap)').replace('([ -]?)', '(?P<gap>[ -]?)')})" for kind, p in PATTERNS.items()))

_ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщъыьэюя", "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"]
_ALPHABETS += ["".join(c for c in map(chr, span) if c.islower() and len(c.upper()) == 1 and c.upper().lower() == c) for span in (range(0x100, 0x180), range(0x3AC, 0x3CF), range(0x450, 0x460))]
_PLACE = {sign: (a, i) for a in _ALPHABETS for i, sign in enumerate(a)}

_CAPITAL = "[" + "".join(c for c in map(chr, range(0x41, 0x530)) if c.isupper() and c.lower() in _PLACE) + "]"
_NAME = rf"{_CAPITAL}(?:['’]{_CAPITAL})?[^\W\d_]+(?:['’-](?!s\b)[^\W\d_]+)*"
_PARTICLE = r"(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|zu|zur|bin|ibn|al|el|y)"
_TITLES = (
    "Mr Mrs Ms Miss Mister Dr Prof Professor Doctor Sir Madam Herr Herrn Frau Mme Mlle Monsieur Madame Sr Sra Srta Señor Señora Don Doña Господин Госпожа"
).split()
_SMALL_TITLES = "monsieur madame señor señora г-н г-жа господин госпожа".split()
_TITLE = "(?:" + "|".join(sorted(_TITLES + _SMALL_TITLES, key=len, reverse=True)) + ")"
#: Titles and then names in a row, with initials and particles between them.
_NAMES_IN_A_ROW = re.compile(rf"(?<!\w)((?:{_TITLE}\.?\s)*)({_NAME}(?:\s(?:{_PARTICLE}\s)*(?:{_CAPITAL}\.|{_NAME}))*)")
#: Every entity but a person has a digit or an at sign.
_HINT = re.compile(r"[@\d]")
#: A text with a person has a title or listed name among these or a small title.
_CAPITALISED = re.compile(rf"{_CAPITAL}[^\W\d_]+")
_OPENERS = {*_GIVEN, *_TITLES, *SURNAMES}
_HAN = range(0x4E00, 0x9FA6)
_SIGN = f"[{chr(_HAN[0])}-{chr(_HAN[-1])}]"
_HAN_SIGN = re.compile(_SIGN)
#: A Chinese name that stands alone, after words for a name or before a title.
_HAN_PERSON = re.compile(
    rf"(?:(?<!{_SIGN})|(?<=我叫)|(?<=名叫)|(?<=姓名)|(?<=我是)|(?<=名字是))([{HAN_SURNAMES}]{_SIGN}{{1,2}}?)(?=先生|女士|小姐|老师|教授|医生|经理|(?!{_SIGN}))"
)


def _shuffle(values: list[int], sizes: list[int], key: bytes) -> list[int]:
    """A keyed one-to-one mapping of lists with values[i] < sizes[i]."""
    values, half = list(values), len(values) // 2
    for turn in range(8):
        mine, other = (range(half), range(half, len(values)))[:: 1 if turn % 2 else -1]
        told = hashlib.shake_256(key + repr((turn, sizes, [values[i] for i in other])).encode()).digest(4 * len(mine) + 1)
        for k, i in enumerate(mine):
            values[i] = (values[i] + int.from_bytes(told[4 * k : 4 * k + 4], "little")) % sizes[i]
    return values


def _rewrite(text: str, key: bytes, alphabets: str | None = None) -> str:
    """Exchange letters and digits for others of their alphabet and case."""
    spot = [i for i, c in enumerate(text) if (c.lower() in _PLACE if alphabets is None else c.lower() in alphabets)]
    place = [(alphabets, alphabets.index(text[i].lower())) if alphabets else _PLACE[text[i].lower()] for i in spot]
    out = list(text)
    for i, (alphabet, _), new in zip(spot, place, _shuffle([p for _, p in place], [len(a) for a, _ in place], key), strict=True):
        out[i] = alphabet[new].upper() if text[i].isupper() else alphabet[new]
    return "".join(out)


def _check_digit(digits: str) -> int:
    """The Luhn digit that completes a card number."""
    double = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d // 10 + d % 10 for d in double) % 10


def _account_valid(value: str) -> bool:
    """Whether the check digits of an international bank account number are right."""
    return len(value) >= 15 and _account_remainder(value) == 1


def _account_remainder(value: str) -> int:
    signs = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in signs[4:] + signs[:4])) % 97


def surrogate(kind: str, value: str, key: str, attempt: int = 0) -> str:
    """The replacement of an entity; ``attempt`` gives another if one is taken."""
    secret = repr((key, kind, attempt)).encode()
    if kind == "email":
        name, _, ending = value.rpartition(".")
        return f"{_rewrite(name, secret)}.{ending}"
    if kind in ("secret", "device", "ipv6"):
        return _rewrite(value, secret, "0123456789abcdef")
    if kind == "access_key":
        start = _KEY_START.match(value)[0]
        return start + _rewrite(value[len(start) :], secret)
    if kind == "account":
        rest = _rewrite(value[4:], secret)
        return f"{value[:2]}{98 - _account_remainder(value[:2] + '00' + rest):02d}{rest}"
    if kind == "social_security":  # areas go from 001 to 899 without 666
        area, group, serial = map(int, value.split("-"))
        area, group, serial = _shuffle([area - 1 - (area > 666), group - 1, serial - 1], [898, 99, 9999], secret)
        return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"
    if kind == "han_person":
        first, *rest = _shuffle([HAN_SURNAMES.index(value[0]), *(_HAN.index(ord(c)) for c in value[1:])], [len(HAN_SURNAMES)] + [len(_HAN)] * (len(value) - 1), secret)
        return HAN_SURNAMES[first] + "".join(chr(_HAN[i]) for i in rest)
    if kind == "ip":
        return ".".join(map(str, _shuffle([int(p) for p in value.split(".")], [256] * 4, secret)))
    if kind == "card":  # a wrong check digit stays as wrong as it was
        off = int(value[-1]) - _check_digit(re.sub(r"\D", "", value[:-1]))
        start = _rewrite(value[:-1], secret)
        return start + str((_check_digit(re.sub(r"\D", "", start)) + off) % 10)
    if kind == "person":
        words = value.split(" ")
        # given names alone may all be taken; then letters are exchanged
        given = _given(words[0]) if len(words) > 1 or attempt < 3 else None
        own = [i for i, w in enumerate(words) if w[0].isupper() and (i or not given)]
        for i, new in zip(own, _rewrite(" ".join(words[i] for i in own), secret).split(), strict=True):
            words[i] = new
        if given:
            group = _GIVEN[given]
            words[0] = group[_shuffle([group.index(given)], [len(group)], secret)[0]]
        return " ".join(words)
    country = re.match(r"\+\d{1,3}(?=\D)|", value)[0]
    return country + _rewrite(value[len(country) :], secret)


def _given(word: str) -> str | None:
    """The listed name that a given name is or, as Anna-Lena, begins with."""
    return next((n for n in (word, word.split("-")[0]) if n in _GIVEN), None)


def _first_name(words: list[str]) -> int | None:
    """Where a person's name begins among capitalised words in a row."""
    for i, (word, following) in enumerate(zip(words, words[1:])):
        if i and words[i - 1] in _PLACE_OPENERS:
            continue
        if _given(word) or (following in SURNAMES and word not in _SENTENCE_OPENERS and word not in _PLACE_OPENERS):
            return i
    return None


def _alone(text: str, words: list[tuple[int, int, str]]) -> bool:
    """Whether the last word is a given name that the text treats as a person."""
    start, end, word = words[-1]
    if not _given(word):
        return False
    opens = len(words) == 1 or words[-2][2] in _SENTENCE_OPENERS
    return bool(opens and (_SPEAKS.match(text, end) or _PRESENTED.search(text[max(0, start - 12) : start])))


def _persons(text: str) -> list[tuple[int, int, str, int]]:
    """Start and end of each word that names a person, the person's whole name
    and the word's place in it."""
    if _OPENERS.isdisjoint(_CAPITALISED.findall(text)) and not any(title in text for title in _SMALL_TITLES):
        return []
    rows, owner = [], {}
    for match in _NAMES_IN_A_ROW.finditer(text):
        words = [(m.start(), m.end(), m[0]) for m in re.compile(r"\S+").finditer(text, *match.span(2))]
        names = [w[2] for w in words]
        first = 0 if match[1] else _first_name(names)
        if first is not None and not match[1] and not _NOT_PERSONS.isdisjoint(names[first + 1 :]):
            continue
        if first is None and _alone(text, words):
            first = len(words) - 1
        person = None if first is None else " ".join(w[2] for w in words[first:])
        rows.append((words, first, person))
        if person and len(words) - first > 1:
            for i, (_, _, word) in enumerate(words[first:]):
                if word[0].isupper() and word[-1] != ".":
                    owner.setdefault(word, (person, i))
    for words, first, person in rows:  # a title with a surname that no full name holds
        if person and len(words) - first == 1:
            owner.setdefault(person, (person, 0))
    found = []
    for words, first, person in rows if owner else ():
        full = person and len(words) - first > 1
        for i, (start, end, word) in enumerate(words):
            if full and i >= first:
                found.append((start, end, person, i - first))
                if word in owner:  # from here on the name alone means this person
                    owner[word] = (person, i - first)
            elif word in owner:
                found.append((start, end, *owner[word]))
    return found


def _is_ipv6(value: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(value))
    except ValueError:
        return False


def _checked(text: str) -> list[tuple[int, int, str, str, int]]:
    """Bank accounts with right check digits, and IPv6 addresses, as ``_entities``."""
    found = []
    for match in _ACCOUNT.finditer(text):
        value = match[0]
        while value and not _account_valid(value):  # a word in capitals may follow
            value = value.rpartition(" ")[0]
        if value:
            found.append((match.start(), match.start() + len(value), "account", value, 0))
    for match in _IPV6.finditer(text) if "::" in text or _COLONS.search(text) else ():
        value = next(filter(_is_ipv6, (match[0], match[0][:-1])), None)  # a colon may follow
        if value:
            found.append((match.start(), match.start() + len(value), "ipv6", value, 0))
    return found


def _covered(text: str, entities: list[tuple[int, int, str, str, int]]) -> str:
    """The text with entities, in order, covered by underscores."""
    parts, at = [], 0
    for start, end, *_ in entities:
        parts += [text[at:start], "_" * (end - start)]
        at = end
    return "".join(parts) + text[at:]


def _entities(text: str) -> list[tuple[int, int, str, str, int]]:
    """Start, end, kind and value of each entity in order; for a word of a
    person's name also its place in the name.  The case of an email address
    doesn't matter."""
    checked = _checked(text) if _HINT.search(text) else []
    if not text.isascii() and _HAN_SIGN.search(text):
        names = {m[1] for m in _HAN_PERSON.finditer(text)}
        if names:  # once found, a name counts everywhere in the text
            every = re.compile("|".join(sorted(names, key=len, reverse=True)))
            checked += [(*m.span(), "han_person", m[0], 0) for m in every.finditer(text)]
    if checked:
        text = _covered(text, sorted(checked))
    found = []
    for match in _FIND.finditer(text) if _HINT.search(text) else ():
        kind = next(k for k in PATTERNS if match[k] is not None)
        found.append((*match.span(), kind, match[0].lower() if kind == "email" else match[0], 0))
    rest = _covered(text, found)
    return sorted(checked + found + [(start, end, "person", name, i) for start, end, name, i in _persons(rest)])


def _replace(text: str, new: dict[tuple[str, str], str]) -> str:
    """The text with the surrogates ``new`` has for (kind, value)."""
    parts, at = [], 0
    for start, end, kind, value, i in _entities(text):
        surrogate = new.get((kind, value), value)
        parts += [text[at:start], surrogate.split(" ")[i] if kind == "person" else surrogate]
        at = end
    return "".join(parts) + text[at:]


def find_entities(docs: DataFrame) -> DataFrame:
    """The different entities in each document: ``row`` (its key), kind and value."""

    def work(batches):
        for batch in batches:
            rows = [
                (row, kind, value)
                for row, text in zip(column(batch, "row").to_pylist(), column(batch, "text").to_pylist(), strict=True)
                if text
                for kind, value in sorted({e[2:4] for e in _entities(text)})
            ]
            yield dict(zip(("row", "kind", "value"), map(list, zip(*rows, strict=True)) if rows else ([], [], []), strict=True))

    return map_arrow(docs.select(row_key().alias("row"), "text"), work, "row string, kind string, value string")


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each different (kind, value).  One that two entities
    share, or that is itself an entity of the corpus, is taken: its entities,
    but for the first of those that share it, try again."""

    def work(batches):
        for batch in batches:
            rows = zip(*(column(batch, c).to_pylist() for c in ("kind", "value", "attempt")), strict=True)
            yield {c: column(batch, c) for c in ("kind", "value", "attempt")} | {"surrogate": [surrogate(k, v, key, a) for k, v, a in rows]}

    schema = "kind string, value string, attempt int, surrogate string"
    known = saved(entities.select("kind", "value").distinct(), "entities")
    given = saved(map_arrow(known.withColumn("attempt", F.lit(0)), work, schema), "surrogates")
    while True:
        first = given.groupBy("kind", "surrogate").agg(F.min("value").alias("first"))
        real = known.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        checked = given.join(first, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
        taken = saved(checked.where("real or value <> first").select("kind", "value", (F.col("attempt") + 1).alias("attempt")), "taken")
        if taken.isEmpty():
            return given.select("kind", "value", "surrogate")
        given = saved(
            given.join(taken, ["kind", "value"], "left_anti").unionByName(map_arrow(taken, work, schema)), "surrogates"
        )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace all entities found in documents.

    Returns doc_id, n_entities (different ones) and text.  Texts without
    entities, null and empty ones too, stay as they are.  Every row is treated,
    whether its doc_id is missing or repeated.
    """
    found = saved(find_entities(docs), "found-entities")
    named = found.join(assign_surrogates(found, key), ["kind", "value"])
    table = named.groupBy("row").agg(F.collect_set(F.struct("kind", "value", "surrogate")).alias("entities"))

    def work(batches):
        for batch in batches:
            texts, counts = [], []
            for text, entities in zip(column(batch, "text").to_pylist(), column(batch, "entities").to_pylist(), strict=True):
                new = {(e["kind"], e["value"]): e["surrogate"] for e in entities or ()}
                counts.append(len(new))
                texts.append(_replace(text, new) if new and text else text)
            yield {"doc_id": column(batch, "doc_id"), "n_entities": counts, "text": texts}

    rows = docs.select("doc_id", "text", row_key().alias("row")).join(table, "row", "left")
    return map_arrow(rows, work, "doc_id long, n_entities long, text string")


def private_corpus(spark: SparkSession, data_dir: str, key: str = "corpus") -> DataFrame:
    """The corpus with personal data replaced.  Pass a secret key of your own
    where the result leaves your hands."""
    return pseudonymise(read_table(spark, data_dir, "documents"), key)
