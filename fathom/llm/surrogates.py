"""Personal data replaced by surrogates of the same type, format, script and gender.

Every entity is mapped by a keyed permutation of all texts of its format: a letter becomes a
letter of the same kind and script, a digit a digit. So the same entity gets the same
surrogate in every document (coreference holds without a shared table), and two entities
never get the same one. A permutation P alone could leave an entity as it is; P run backward
on the successor of P(x) can't, and is a permutation too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame

from fathom.llm import textarrays as ta

ROUNDS = 6

# Characters that may stand for each other.
ALPHABETS = (
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóú", "àèìòù", "âêîôû", "äëïöü", "ñç", "ãõ",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
)

# Given names by script and gender: women's, then men's.
GIVEN_NAMES = (
    """Abigail Ada Adele Adriana Agnes Agnieszka Aisha Alexandra Alexis Alice Alicia Alison Allison Amanda Amelia Amina
    Amy Ana Andrea Angela Angelica Anita Anke Ann Anna Anne Annette Annie Antonia Ashley Astrid Audrey Ayesha
    Barbara Beatrice Beatriz Bernadette Bertha Beth Betty Beverly Birgit Bonnie Brenda Bridget Brigitte Brittany
    Camila Camille Carla Carmen Carol Caroline Carolyn Catalina Catherine Cecilia Chantal Charlotte Cheryl
    Chiara Chloe Christina Christine Cindy Claire Clara Claudia Colleen Connie Corinne Cristina Cynthia Daniela
    Danielle Deborah Debra Denise Diana Diane Dolores Donna Dora Doris Dorothy Edith Eileen Elaine Eleanor Elena
    Elisa Elisabeth Elizabeth Ella Ellen Elsa Emily Emma Erica Erika Esther Eva Evelyn Fatima Federica Fiona
    Florence Frances Francesca Franziska Gabriela Gabrielle Georgia Geraldine Gertrude Gina Giulia Gladys Gloria Grace
    Greta Guadalupe Hannah Harriet Heather Heidi Heike Helen Helena Helga Hilda Ida Ines Ingrid Irene Irina
    Isabel Isabella Isabelle Jacqueline Jana Jane Janet Janice Jasmine Jean Jeanne Jennifer Jenny Jessica Jill
    Joan Joanna Josephine Joyce Juana Judith Judy Julia Juliana Julie Juliette Karen Karin Katarzyna Kate
    Katherine Kathleen Kathryn Katie Katja Kayla Kelly Kerstin Khadija Kimberly Kirsten Kristen Kristin Larissa
    Laura Lauren Leah Lena Leonie Leticia Lilian Lillian Linda Lisa Lois Lorraine Louise Lucia Lucie Lucy Luisa
    Lydia Lynn Madeleine Madison Magdalena Manon Margaret Margarita Maria Marianne Marie Marilyn Marina Marion Marjorie
    Marlene Marta Martha Martina Martine Mary Maureen Megan Melanie Melissa Mercedes Michelle Mildred Miriam
    Molly Monica Monika Monique Nadia Nancy Naomi Natalia Natalie Natasha Nathalie Nicole Nina Noemi Nora Norma
    Olga Olivia Pamela Patricia Paula Pauline Petra Phyllis Pilar Priya Rachel Raquel Rebecca Regina Renate
    Renee Rita Roberta Rocio Rosa Rosemary Ruth Sabine Sabrina Samantha Sandra Sara Sarah Shannon Sharon Sheila
    Shirley Silvia Simone Sofia Sonia Sophia Sophie Stefanie Stella Stephanie Susan Susanne Suzanne Sydney Sylvia
    Sylvie Tamara Tanya Tara Teresa Theresa Tiffany Tina Tracy Ulrike Ursula Valentina Valeria Valerie Vanessa
    Vera Veronica Victoria Virginia Vivian Wanda Wendy Yolanda Yvonne Zoe""".split(),
    """Aaron Abdul Abdullah Abraham Adam Adrian Ahmed Alan Albert Alberto Alejandro Alessandro Alex Alexander Alexandre
    Alfred Alfredo Ali Allen Alvaro Anders Andre Andreas Andres Andrew Andrzej Angelo Anthony Antoine Anton
    Antonio Armando Arnold Arthur Arturo Austin Axel Barry Benjamin Bernard Bernd Bernhard Bjorn Bob Boris Brad Bradley
    Brandon Brian Bruce Bruno Bryan Byron Calvin Carl Carlo Carlos Cesar Charles Christian Christoph Christophe
    Christopher Claude Clifford Craig Curtis Dale Daniel Darren David Dennis Derek Diego Dieter Dirk Dmitri
    Dominic Donald Douglas Duncan Dustin Dylan Edgar Edmund Eduard Eduardo Edward Edwin Elias Elijah Emilio
    Emmanuel Enrique Eric Erik Ernest Ernesto Ethan Eugene Fabio Federico Felipe Felix Fernando Florian
    Francesco Francis Francisco Franck Frank Franz Fred Frederick Friedrich Fritz Gabriel Gareth Gary Geoffrey
    Georg George Gerald Gerard Gerardo Gerhard Gilbert Giovanni Giuseppe Glenn Gordon Graham Greg Gregory
    Guillaume Guillermo Gunther Gustav Gustavo Hamza Hans Harold Harry Hassan Hector Heinrich Heinz Helmut Henri
    Henrik Henry Herbert Herman Hiroshi Horst Howard Hubert Hugo Ian Ibrahim Ignacio Igor Isaac Ivan Jack Jacob
    Jacques Jaime Jakob James Jamie Jan Jason Javier Jeff Jeffrey Jens Jeremy Jerome Jerry Jesse Jim Jimmy
    Joachim Joao Joaquin Joe Joel Johan Johann Johannes John Johnny Jon Jonas Jonathan Jordan Jorge Jose Josef Joseph
    Joshua Juan Julian Julien Jurgen Justin Karl Keith Kenji Kenneth Kevin Klaus Kurt Kyle Lars Laurent Lawrence
    Leo Leon Leonard Leonardo Leroy Leslie Lewis Liam Lorenzo Louis Luca Lucas Ludwig Luigi Luis Lukas Luke
    Manfred Manuel Marc Marcel Marcelo Marco Marcos Marcus Mario Mark Markus Martin Marvin Mateo Mathieu Matteo
    Matthew Matthias Maurice Maximilian Michael Michel Miguel Mohamed Mohammad Mohammed Muhammad Mustafa Nathan
    Nathaniel Neil Nicholas Nicolas Nigel Nils Noah Norman Oliver Olivier Omar Oscar Otto Pablo Pascal Patrick
    Paul Paulo Pedro Peter Philip Philipp Philippe Phillip Pierre Pietro Piotr Rafael Rainer Rajesh Ralph Ramon
    Raul Raymond Reinhard Ricardo Richard Rob Robert Roberto Rodrigo Roger Roland Rolf Roman Ronald Rory Ross
    Roy Ruben Rudolf Russell Ryan Salvador Samuel Santiago Scott Sean Sebastian Serge Sergio Seth Shane Sidney
    Simon Stanley Stefan Stefano Stephen Steve Steven Stuart Sven Terry Theodore Thierry Thomas Tim Timothy
    Tobias Todd Tom Tomas Tony Travis Trevor Tyler Ulrich Uwe Vernon Victor Vincent Vincenzo Vladimir Walter
    Wayne Werner Wilhelm William Wolfgang Xavier Yusuf Yves Zachary""".split(),
    """Александра Алина Алла Анастасия Анна Валентина Валерия Вера Виктория Галина Дарья Евгения Екатерина Елена
    Елизавета Зинаида Инна Ирина Ксения Лариса Людмила Маргарита Марина Мария Надежда Наталья Нина Оксана Ольга
    Полина Раиса Светлана София Тамара Татьяна Юлия""".split(),
    """Александр Алексей Анатолий Андрей Антон Артём Борис Вадим Валерий Василий Виктор Виталий Владимир Владислав
    Вячеслав Геннадий Георгий Григорий Денис Дмитрий Евгений Иван Игорь Илья Кирилл Константин Леонид Максим
    Михаил Никита Николай Олег Павел Пётр Роман Сергей Станислав Степан Юрий Ярослав""".split(),
)

# Given names that are also places or common words; they need one of the common family names behind them.
UNSURE_NAMES = set("""Austin Charlotte Florence Georgia Grace Santiago Victoria Virginia Jean Ross Dale
    Jordan Madison Mercedes Roman Sydney""".split())
FAMILY_NAMES = set("""Adams Allen Anderson Baker Bennett Brown Campbell Carter Clark Collins Cooper Cox Cruz Davies Davis Diaz
    Edwards Evans Fischer Flores Garcia Gomez Gonzalez Gray Green Hall Harris Hernandez Hill Hughes Jackson Johnson Jones Kelly
    Khan Kim King Lee Lewis Lopez Martin Martinez Miller Mitchell Moore Morgan Morris Müller Murphy Murray Nelson Nguyen Parker
    Patel Perez Phillips Ramirez Reed Reyes Rivera Roberts Robinson Rodriguez Rogers Sanchez Schmidt Schneider Scott Silva Smith
    Stewart Taylor Thomas Thompson Torres Turner Walker Ward Watson Weber White Williams Wilson Wood Wright Young""".split())

# Titles before a name, by gender; the last group says nothing of it.
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа")
MALE_TITLES = ("Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr", "Господин")
OTHER_TITLES = ("Dr", "Prof")

_GAP = r"[^\w\n]{0,6}"
_SPACE = r"[ .()/\u00a0\u202f\u2010-\u2015-]{0,3}"
_BREAK = r"[ .\u00a0\u202f\u2010-\u2015-]"
_DATE = r"\d\d?[./ -]\d\d?[./ -](?:1[89]|20)\d\d(?!\d)|\d\d?[./-]\d\d?[./-]\d\d[ ]\d\d?:"
_NUMBER = re.compile(
    r"(?P<address>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.?\d))"
    r"|(?P<card>(?<!\d)(?!97[89][ -])\d(?:[ -]?\d){12,18}(?!\d))"  # 978 and 979 alone begin book numbers
    r"|(?P<number>(?<!\d)\d{3}-\d{2}-\d{4}(?!\d))"
    rf"|(?P<phone>\+1(?:{_SPACE}\d){{10}}(?!\d)|\+[2-9](?:{_SPACE}\d){{7,14}}(?!\d)"
    rf"|\+\d{{1,3}}(?:{_GAP}\d{{2,4}}){{2,5}}(?!\d)|(?<!\d)(?:\d{{3}}{_GAP})?\d{{3}}-\d{{4}}(?!\d)"
    rf"|(?<!\d)(?<!\d[-./,])(?:\d{{3}}\)?{_BREAK}\d{{3}}{_BREAK}\d{{4}}|[6-9]\d\d{_BREAK}\d\d{_BREAK}\d\d{_BREAK}\d\d"
    rf"|(?!{_DATE})00?[1-9](?:{_SPACE}\d){{7,10}})(?![.,]?\d))")
_START = re.compile(r"[+\d]")
_DIGITS = re.compile(r"\d*")
_SECRET = re.compile(r"[0-9A-Za-z_-]*")
_SECRET_HEAD = re.compile(r"[0-9A-Za-z_-]*\Z")
_LOCAL = re.compile(r"[\w.+-]*\w[+-]*\Z")
_DOMAIN = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*\.[^\W\d_]{2,}")
_GIVEN = {name: (k, i) for k, names in enumerate(GIVEN_NAMES) for i, name in enumerate(names)}
_TITLES = {**dict.fromkeys(FEMALE_TITLES, "woman"), **dict.fromkeys(MALE_TITLES, "man"), **dict.fromkeys(OTHER_TITLES, "person")}
_NAME = r"[^\W\d_](?:['’][^\W\d_])?[^\W\d_]+(?:[-'’](?!s\b)[^\W\d_]+)?"
_CAPITALIZED = re.compile(r"\b[^\W\d_a-zа-яё][^\W\d_]+(?=\.?[ ][^\W\d_])")
_NAMED = re.compile(rf"\.?[ ]({_NAME})")
_FAMILY = re.compile(rf"(?:[ ](?:[^\W\d_]\.|de|del|della|da|di|la|van|von|den|der))*[ ]({_NAME})")
_PLACE = {c: (k, i) for k, letters in enumerate(ALPHABETS) for i, c in enumerate(letters)}


class Surrogates:
    """The keyed mapping from entities to surrogates."""

    def __init__(self, key: bytes):
        self.key = key
        self.of = lru_cache(100_000)(self._of)
        self.given: dict[str, str] = {}
        for names in GIVEN_NAMES:
            names = sorted(names, key=lambda n: blake2b(n.encode(), key=key).digest())
            self.given.update(zip(names, names[1:] + names[:1]))

    def _shift(self, values: list[int], sizes: list[int], kind: str, sign: int) -> list[int]:
        """A Feistel network over digits of mixed sizes; sign -1 undoes sign 1."""
        half = len(values) // 2
        left, right = range(half), range(half, len(values))
        values = values[:]
        for turn in range(ROUNDS)[::sign]:
            change, keep = (left, right) if turn % 2 else (right, left)
            told = repr((kind, turn, sizes, [values[i] for i in keep])).encode()
            stream = b"".join(blake2b(told, key=self.key, salt=bytes([k % 256])).digest()
                              for k in range(1 + len(change) * 4 // 64))
            for n, i in enumerate(change):
                values[i] = (values[i] + sign * int.from_bytes(stream[4 * n:4 * n + 4], "big")) % sizes[i]
        return values

    def _moved(self, values: list[int], sizes: list[int], kind: str) -> list[int]:
        """A permutation without fixed points, as long as one size is over 1."""
        values = self._shift(values, sizes, kind, 1)
        values[0] = (values[0] + 1) % sizes[0]
        return self._shift(values, sizes, kind, -1)

    def letters(self, text: str, kind: str) -> str:
        """`text` with each letter and digit replaced by one of the same alphabet and case."""
        low = [c.lower() if len(c.lower()) == 1 else c for c in text]
        at = [i for i, c in enumerate(low) if c in _PLACE]
        if not at:
            return text
        alphabets = [ALPHABETS[_PLACE[low[i]][0]] for i in at]
        moved = self._moved([_PLACE[low[i]][1] for i in at], [len(a) for a in alphabets], kind)
        out = list(text)
        for i, letters, value in zip(at, alphabets, moved):
            out[i] = letters[value].upper() if text[i] != low[i] else letters[value]
        return "".join(out)

    def _of(self, kind: str, text: str) -> str:
        if kind == "address":
            parts = [int(p) for p in text.split(".")]
            bounds = [(0, 10) if p < 10 else (10, 90) if p < 100 else (100, 156) for p in parts]
            moved = self._moved([p - low for p, (low, _) in zip(parts, bounds)], [n for _, n in bounds], kind)
            return ".".join(str(low + m) for m, (low, _) in zip(moved, bounds))
        if kind == "card":  # a valid check digit stays valid, a wrong one wrong by as much
            digits = re.sub(r"\D", "", text)
            body = self.letters(digits[:-1], kind)
            last = (int(digits[-1]) - _check_digit(digits[:-1]) + _check_digit(body)) % 10
            fresh = iter(f"{body}{last}")
            return re.sub(r"\d", lambda _: next(fresh), text)
        if kind == "email":
            name, _, domain = text.rpartition("@")
            host, dot, top = domain.rpartition(".")
            return self.letters(f"{name}@{host}", kind) + dot + top
        if kind == "phone" and text[0] == "+":
            code = re.match(r"\+\d{1,3}", text)[0]
            return code + self.letters(text[len(code):], kind)
        if kind == "secret" and re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", text):
            moved = self._moved([int(c, 16) for c in text], [16] * len(text), kind)
            fresh = "".join(f"{v:x}" for v in moved)
            return fresh if text == text.lower() else fresh.upper()
        return self.letters(text, kind)

    def person(self, name: str, gender: int | None) -> str:
        """A given name becomes another of its script and gender; other parts change letters."""
        parts = name.split(" ")
        known = _GIVEN.get(parts[0])
        if known and (len(parts) > 1 or gender is None or known[0] % 2 == gender):
            return " ".join([self.given[parts[0]], *(p if p.islower() else self.of("family", p) for p in parts[1:])])
        return " ".join(p if p.islower() else self.of("family", p) for p in parts)


def _check_digit(digits: str) -> int:
    doubled = (int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits)))
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the personal data in a text, in order, without overlaps."""
    found: list[tuple[int, int, str]] = []
    at = text.find("@")
    while at >= 0:
        name, domain = _LOCAL.search(text, max(0, at - 64), at), _DOMAIN.match(text, at + 1)
        if name and domain:
            found.append((name.start(), domain.end(), "email"))
        at = text.find("@", at + 1)
    taken, refused = found[:], 0  # up to `refused` stands a long word that is no secret
    start = _START.search(text)
    while start:
        at = start.start()
        entity = None
        if at >= refused and text[at] != "+":
            entity, refused = _long_word(text, at)
        if not entity and (match := _NUMBER.match(text, at)):
            entity = match.start(), match.end(), match.lastgroup
        if not entity:
            start = _START.search(text, max(_DIGITS.match(text, at + 1).end(), at + 1))
            continue
        if not any(a < entity[1] and entity[0] < b for a, b, _ in taken):
            found.append(entity)
        start = _START.search(text, entity[1])
    found += _people(text)
    found.sort()
    return [f for k, f in enumerate(found) if not k or f[0] >= max(g[1] for g in found[:k])]


def _people(text: str) -> Iterator[tuple[int, int, str]]:
    """Names after a title, and given names with the family name behind them."""
    done = 0
    for match in _CAPITALIZED.finditer(text):
        first, last, word = match.start(), match.end(), match[0]
        if first < done:
            continue
        if kind := _TITLES.get(word):
            named = _NAMED.match(text, last)
            if not named or not named[1][0].isupper():
                continue
            first, last, word = named.start(1), named.end(), named[1]
        elif word not in _GIVEN:
            continue
        family = _FAMILY.match(text, last)
        if family and family[1][0].isupper() and (kind or word not in UNSURE_NAMES or family[1] in FAMILY_NAMES):
            last = family.end()
            if family[1] in _GIVEN and (more := _FAMILY.match(text, last)) and more[1][0].isupper():
                last = more.end()  # behind a second given name
        elif not kind:
            continue
        yield first, last, kind or "person"
        done = last


def _long_word(text: str, at: int) -> tuple[tuple[int, int, str] | None, int]:
    """The secret or long number around the digit at `at`, if any, and where a word that is neither ends."""
    last = _SECRET.match(text, at).end()
    first = _SECRET_HEAD.search(text, max(0, at - 256), at).start()
    word = text[first:last]
    if len(word) >= 16 and word.isdigit():
        return (first, last, "card" if len(word) < 20 else "number"), 0
    return ((first, last, "secret"), 0) if _is_secret(word) else (None, last)


def _is_secret(word: str) -> bool:
    """Long, with several changes between digits and letters, as keys and tokens have."""
    return len(word) >= 20 and len(re.findall(r"\d[A-Za-z]|[A-Za-z]\d", word)) >= 4


def replace_entities(text: str, surrogates: Surrogates) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with surrogates, and (kind, start, length) of each in the new text."""
    parts, log, at, size = [], [], 0, 0
    for first, last, kind in find_entities(text):
        own = text[first:last]
        fresh = (surrogates.person(own, {"woman": 0, "man": 1}.get(kind)) if kind in ("woman", "man", "person")
                 else surrogates.of(kind, own))
        parts += text[at:first], fresh
        size += first - at
        log.append((kind if kind not in ("woman", "man") else "person", size, len(fresh)))
        size += len(fresh)
        at = last
    return "".join([*parts, text[at:]]), log


def _replaced(key: bytes):
    log_kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        for chunk in ta.chunks(batches):
            texts, logs = ta.column(chunk, "text").to_pylist(), []
            for i, text in enumerate(texts):
                log = []
                if text:
                    texts[i], log = replace_entities(text, surrogates)
                logs.append(None if text is None else [dict(zip(("kind", "start", "length"), x)) for x in log])
            at = chunk.schema.get_field_index("text")
            columns = [*chunk.columns, pa.array(logs, log_kind)]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=[*chunk.schema.names, "entities"])
    return run


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """`docs` with surrogates in `text`, and `entities`: kind, start and length of each of them.

    Covers email and network addresses, phone, card and identity numbers, keys and tokens, and
    names after a title or that begin with a common given name. Other names stay. Everything else in a text stays as it is, as do
    all other columns; one named entities is replaced. A null text stays null. Who holds the
    key (up to 64 bytes) can link surrogates to entities, so it must be kept like them.
    """
    docs = docs.drop("entities")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_replaced(key), fields + ", entities array<struct<kind:string,start:int,length:int>>")
