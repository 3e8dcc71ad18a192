import hashlib
import heapq
import random
import re

from medalla.llm import turn_costs
from medalla.llm.conversation_repair import conversation_report, repair_conversations

MESSAGES = "conv_id long, turn long, role string, text string, cost string, place string"
ORDERED, BEGUN = "(s?(ua)+)?", "s?(ua)*u?"


def cheapest(messages):
    """(cost, audit, repaired lines) by trying all edits, cheapest first. messages: (role, text, fault)."""
    heap, done = [(0, "", 0, "", ())], {}
    while heap:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        if at == len(messages) and re.fullmatch(ORDERED, roles):
            return cost, audit, lines
        key = (at, roles[-1:], len(roles) > 0)
        if done.setdefault(key, (cost, audit)) < (cost, audit):
            continue
        offers = [(3, "I", 0, name, "") for name in ("user", "assistant")]
        if at < len(messages):
            role, text, fault = messages[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles, lines))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                offers += [(more, "K", 1, role, text), (3 + more, "R", 1, "user", text), (3 + more, "R", 1, "assistant", text)]
        for price, letter, step, role, text in offers:
            if re.fullmatch(BEGUN, roles + (role or "x")[0]):
                heapq.heappush(heap, (cost + price, audit + letter, at + step, roles + role[0], lines + (f"{role}:{text}",)))


def faults(messages):
    seen, found = set(), []
    for role, text in messages:
        last = re.findall(r"[^\x20\x09-\x0D]", text or "")[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[0] not in ".!?" else None)
        seen.add((role, text))
    return found


def expected(messages):
    found = faults(messages)
    cost, audit, lines = cheapest([(*m, f) for m, f in zip(messages, found)])
    initials = [(role or " ")[:1] for role, _ in messages]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return [*map(found.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()]


def made_up(rng, count):
    """A chat made up for the test, with faults of every kind."""
    return [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice(["Yes.", "No!", "cut o", " \t", "", f"Word {k}.", f"Word {k}?", f"word {k}"])) for k in range(count)]


def test_reports_are_those_of_trying_everything(spark):
    rng = random.Random(8)
    chats = [made_up(rng, n) for n in [*range(8)] * 12 + [25, 40, 60]]
    chats += [[("user", f"Question {k}?") for k in range(23)], [("assistant", "Same.")] * 20, [("system", "Only this.")]]
    rows = [(k, 10 + 2 * t, role, text, "", "") for k, chat in enumerate(chats) for t, (role, text) in enumerate(chat)]
    rng.shuffle(rows)
    for piece in (3, 4096):
        got = {r.conv_id: r for r in conversation_report(spark.createDataFrame(rows, MESSAGES).repartition(7), piece).collect()}
        assert set(got) == {k for k, chat in enumerate(chats) if chat}
        for k, chat in enumerate(chats):
            if chat:
                assert list(got[k])[1:] == [len(chat) - 1, *expected(chat)], (piece, chat)


def test_costs_stay_few():
    """Passes over pieces end because only so many different costs exist."""
    found, new = {turn_costs.END}, [turn_costs.END]
    while new:
        new = [c for c in {turn_costs.before(kind, costs) for costs in new for kind in "suaxSUAX"} if c not in found]
        found.update(new)
    assert len(found) == 30


def test_odd_rows(spark):
    assert conversation_report(spark.createDataFrame([], MESSAGES)).count() == 0
    rows = [(None, None, "user", "Hello.", "", ""), (None, None, "user", "Hello.", "", ""), (None, 5, "assistant", "Hi.", "", ""), (1, None, None, None, "", ""), (2, 3, "user", "x " * 200_000 + "end.", "", "")]
    got = {r.conv_id: r for r in conversation_report(spark.createDataFrame(rows, MESSAGES)).collect()}
    assert [list(got[k])[1:7] for k in (None, 1, 2)] == [[0, 0, 1, 0, 1, 4], [0, 1, 0, 0, 0, 4], [0, 0, 0, 0, 0, 3]]
    assert [got[k].audit for k in (None, 1, 2)] == ["KDK", "D", "KI"]
    edits = repair_conversations(spark.createDataFrame(rows[:3], MESSAGES)).orderBy("place").collect()
    assert [(e.edit, e.role, e.text) for e in edits] == [("K", "user", "Hello."), ("D", None, None), ("K", "assistant", "Hi.")]
