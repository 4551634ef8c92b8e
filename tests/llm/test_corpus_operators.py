"""The corpus operators on small made-up documents, against brute force and round trips."""

import hashlib
import itertools
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import chat, exact_dedup, mixing, near_dedup, packing, quality_rules, token_files, warc, weak_labels
from reviewlens.llm.tokens import json_encoder, tokenizer_file
from reviewlens.llm.words import split_words
from reviewlens.plans.storage import new_run_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i % 977}x{i % 31}" for i in range(9000))
# Made up for the tests: copies, near copies, odd spacing, other scripts, nulls and a very long text.
TEXTS = [
    "The quick brown fox jumps over the lazy dog near the old river bank today",
    "the quick brown FOX jumps over the lazy dog near the old river bank today",
    "The quick brown fox jumps over the lazy dog near the old river bank tonight",
    "  one\ttwo\n\nthree\x0b ",
    "Écoute, l'été: ça va? ÉCOUTE",
    "écoute, l'été: ça va? écoute",
    "日本語のテキスト と 言葉",
    "same line\nsame line\nother line\nsame line",
    "",
    " \n ",
    None,
    "a",
    "A",
    LONG,
    LONG + " end",
]
ROWS = [(i, t, ["en", "fr", None][i % 3], ["s1", "s2", None][i % 3]) for i, t in enumerate(TEXTS)]
SCHEMA = "doc_id long, text string, lang string, source string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns whose names the operators use themselves.
    return spark.createDataFrame(ROWS, SCHEMA).withColumns({c: F.lit("x") for c in ("size", "digest", "kept", "row", "hash")})


@pytest.fixture(scope="module")
def odd(spark):
    """Null ids, an id given twice, and rows repeated whole."""
    return spark.createDataFrame([(None, "a b", None, None), (None, None, None, None), (5, "a b", "en", "s"), (5, "a b", "en", "s")], SCHEMA)


def test_packing_keeps_every_token_once(docs):
    encode = json_encoder(tokenizer_file("word_bpe_49k.json"))
    pieces = sorted(packing.pack(docs, capacity=64, block_windows=4).collect(), key=lambda p: (p.doc_id, p.start))
    for doc_id, own in itertools.groupby(pieces, key=lambda p: p.doc_id):
        held = np.frombuffer(b"".join(p.token_ids for p in own), "<u4").tolist()
        assert held == encode([TEXTS[doc_id] or ""])[0] + [2]
    for _, own in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), key=lambda p: p.sequence_id):
        at = 0
        for p in own:
            assert p.offset == at
            at += p.length
        assert at <= 64


def test_differencing_gives_near_equal_windows():
    lengths = np.random.default_rng(3).integers(1, 400, 300)
    sums = np.bincount(packing.spread(lengths, 10), lengths, 10)
    assert sums.sum() == lengths.sum() and sums.max() - sums.min() <= 3


def test_token_files_match_direct_encoding(spark, docs):
    from reviewlens.llm.tokens import piece_encoder

    encode = piece_encoder(tokenizer_file("piece_bpe_32k.model"))
    folder = new_run_folder(spark, "tokens")
    counts = {r.doc_id: r.n_tokens for r in token_files.token_counts(docs.repartition(3), folder).collect()}
    assert counts == {i: len(encode([t or ""])[0]) for i, t in enumerate(TEXTS)}
    whole = sorted((r.shard, r.place, r.n_tokens) for r in token_files.document_lengths(spark, folder).collect())
    assert whole == sorted((r.shard, r.place, r.n_tokens) for r in token_files.document_lengths(spark, folder, block=7).collect())


def test_token_files_stay_small_however_much_a_task_reads(spark, docs):
    folder = new_run_folder(spark, "tokens")
    many = docs.where("length(text) < 1000").crossJoin(spark.range(200).withColumnRenamed("id", "copy")).coalesce(1)
    counts = token_files.token_counts(many, folder, shard_tokens=500)
    assert counts.distinct().count() == many.select("doc_id").distinct().count()
    assert counts.count() == many.count()
    files = spark.read.format("binaryFile").load(f"{folder}/names=false")
    assert files.agg(F.max("length")).first()[0] < 2 * (500 + 1000)


def test_exact_duplicates(docs):
    groups = {}
    for i, t in enumerate(TEXTS):
        groups.setdefault(lower(t), []).append(i)
    for capacity in (2, 100_000):
        for r in exact_dedup.exact_duplicates(docs, capacity=capacity).collect():
            own = groups[lower(TEXTS[r.doc_id])]
            assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))
            assert r.text_sha256 == hashlib.sha256(lower(TEXTS[r.doc_id]).encode()).hexdigest()


def test_near_duplicates_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    base = [f"word{i}" for i in range(120)]
    texts = [""]
    for _ in range(70):  # copies with a few to many changed words, on both sides of the threshold
        changed = list(base)
        for i in draw.integers(0, 120, draw.integers(0, 9)):
            changed[i] = f"new{draw.integers(10**6)}"
        texts.append(" ".join(changed))
    texts += [t or "" for t in TEXTS]
    sets = []
    for t in texts:
        w = WORD.findall(lower(t))
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    component = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in range(len(texts))
    }


def test_near_duplicates_whose_minima_agree_less_than_their_sets(spark):
    # Made up: three of four shingles are shared, but only 68.3 % of the minima are equal.
    words = [f"w8018x{i}" for i in range(8)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:7]))]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {1}


def test_mix_reaches_its_targets(spark):
    rows = [(i, f"s{i % 4 if i % 3 else 0}", 20 + i % 50, 1.0) for i in range(4000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long, weight double")
    mixed = mixing.mix(sized).collect()
    assert sorted(mixed) == sorted(mixing.mix(sized.repartition(7)).collect())
    total, targets = 0, {}
    for r in mixed:
        assert r.taken <= 2 * r.size
        targets[r.source] = r.target
        total += r.taken
    for source, target in targets.items():
        assert abs(sum(r.taken for r in mixed if r.source == source) - target) <= 70
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r[2] for r in rows))


def test_mix_with_a_source_without_words(spark):
    full = [(i, "one two three four", "en", f"s{i % 2}") for i in range(40)]
    blank = [(100, None, "en", "blank"), (101, "", "en", "blank"), (102, " \n", "en", "blank")]
    mixed = mixing.mixed_documents(spark.createDataFrame(full + blank, SCHEMA)).collect()
    assert {r.source for r in mixed} == {"s0", "s1"}
    assert abs(len(mixed) - 1.5 * len(full)) <= 2
    assert mixing.mixed_documents(spark.createDataFrame(blank, SCHEMA)).collect() == []


def test_quality_measures(docs):
    for r in quality_rules.measure_quality(docs).collect():
        text = TEXTS[r.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 20 or 100 * r.n_repeat_words > 30 * len(words))


# The first article of the Universal Declaration of Human Rights, in some scripts with everyday sentences made up for the test.
PROSE = {
    "Devanagari": "सभी मनुष्यों को गौरव और अधिकारों के मामले में जन्मजात स्वतन्त्रता और समानता प्राप्त है। उन्हें बुद्धि और अन्तरात्मा की देन प्राप्त है और परस्पर उन्हें भाईचारे के भाव से बर्ताव करना चाहिए। आज सुबह बहुत ठंड थी, इसलिए मेरी दादी ने चूल्हे पर चाय बनाई और हम सब आँगन में बैठकर पुराने दिनों की बातें करते रहे। दोपहर तक धूप निकल आई और बच्चे नदी के किनारे खेलने चले गए।",
    "Gujarati": "પ્રતિષ્ઠા અને અધિકારોની દૃષ્ટિએ સર્વ માનવો જન્મથી સ્વતંત્ર અને સમાન હોય છે. તેમનામાં વિચારશક્તિ અને અંતઃકરણ હોય છે અને તેમણે પરસ્પર બંધુત્વની ભાવનાથી વર્તવું જોઇએ.",
    "Tamil": "மனிதப் பிறிவியினர் சகலரும் சுதந்திரமாகவே பிறக்கின்றனர்; அவர்கள் மதிப்பிலும், உரிமைகளிலும் சமமானவர்கள், அவர்கள் நியாயத்தையும் மனச்சாட்சியையும் இயற்பண்பாகப் பெற்றவர்கள். அவர்கள் ஒருவருடனொருவர் சகோதர உணர்வுப் பாங்கில் நடந்துகொள்ளல் வேண்டும். இன்று காலை மழை பெய்தது, அதனால் நாங்கள் வீட்டில் இருந்து பழைய கதைகளைப் பேசினோம். மதியம் வெயில் வந்தது, குழந்தைகள் ஆற்றின் கரையில் விளையாடச் சென்றார்கள், அம்மா சமையல் செய்தார், அப்பா புத்தகம் படித்தார்.",
    "Telugu": "ప్రతిపత్తిస్వత్వముల విషయమున మానవులెల్లరును జన్మతః స్వతంత్రులును సమానులును నగుదురు. వారు వివేదన-అంతఃకరణ సంపన్నులగుటచే పరస్పరము భ్రాతృభావముతో వర్తింపవలయును. ఈ రోజు ఉదయం వర్షం పడింది, అందుకే మేము ఇంట్లో కూర్చుని పాత కథలు చెప్పుకున్నాము.",
    "Georgian": "ყველა ადამიანი იბადება თავისუფალი და თანასწორი თავისი ღირსებითა და უფლებებით. მათ მინიჭებული აქვთ გონება და სინდისი და ერთმანეთის მიმართ უნდა იქცეოდნენ ძმობის სულისკვეთებით.",
    "Ethiopic": "የሰው ልጅ ሁሉ ሲወለድ ነጻና በክብርና በመብትም እኩልነት ያለው ነው። የተፈጥሮ ማስተዋልና ሕሊና ስላለው አንዱ ሌላውን በወንድማማችነት መንፈስ መመልከት ይገባዋል።",
    "Hangul": "모든 인간은 태어날 때부터 자유로우며 그 존엄과 권리에 있어 동등하다. 인간은 천부적으로 이성과 양심을 부여받았으며 서로 형제애의 정신으로 행동하여야 한다. 오늘 아침에는 비가 많이 와서 우리는 집에서 오래된 이야기를 나누었다. 점심 때가 되자 해가 나왔고 아이들은 강가로 놀러 갔으며 할머니는 부엌에서 따뜻한 국을 끓이셨다.",
    "Arabic": "يولد جميع الناس أحرارا متساوين في الكرامة والحقوق، وقد وهبوا عقلا وضميرا وعليهم أن يعامل بعضهم بعضا بروح الإخاء. كان الجو باردا هذا الصباح، فجلسنا في البيت نشرب الشاي ونتحدث عن الأيام القديمة. وعند الظهر أشرقت الشمس وذهب الأطفال للعب قرب النهر مع أصدقائهم.",
    "Hebrew": "כל בני האדם נולדו בני חורין ושווים בערכם ובזכויותיהם. כולם חוננו בתבונה ובמצפון, לפיכך חובה עליהם לנהוג איש ברעהו ברוח של אחווה.",
    "Greek": "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια και τα δικαιώματα. Είναι προικισμένοι με λογική και συνείδηση, και οφείλουν να συμπεριφέρονται μεταξύ τους με πνεύμα αδελφοσύνης.",
    "Cyrillic": "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью и должны поступать в отношении друг друга в духе братства.",
}


def test_prose_of_every_script_is_kept():
    # Made up: Cherokee letters, which have no band, and noise that no script excuses.
    draw = np.random.default_rng(6)
    cherokee = " ".join("".join(map(chr, draw.integers(0x13A0, 0x13F0, 5))) for _ in range(40))
    noise = [" ".join("*#" * (i % 5 + 1) + "→" * (i % 7) for i in range(60)), " ".join("क" * (i + 1) for i in range(40))]
    texts = [*PROSE.values(), cherokee, *noise]
    assert quality_rules.scripts(split_words(pa.array(texts))) == [*PROSE, "other", "Latin", "Devanagari"]
    kept = quality_rules.Rules().measure(pa.array(texts), pa.array([None] * len(texts), pa.string()))["kept"]
    assert kept.tolist() == [True] * (len(PROSE) + 1) + [False] * 2


def test_archive_round_trip(spark):
    page = "<p>" + "x" * 200
    rows = [(3, "http://a", page), (1, "http://b\r\nX: y", page), (2, None, "<p>"), (4, "u", "<p>"), (5, "u", None)]
    folder = new_run_folder(spark, "archive")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    records = warc.read_archive(spark, folder)
    read = {r.page_id: r for r in records.collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in read.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None)
    }
    assert all(bytes(read[i].payload) == (html or "").encode() for i, _, html in rows)
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    for r in records.select("page_id", warc.record_bytes(records).alias("data")).collect():
        head, body = bytes(r.data).split(b"\r\n\r\n", 1)
        assert len(body) == int(re.search(rb"\r\nContent-Length: (\d+)", head)[1])


def test_chat_round_trip_and_attachments(spark):
    # Made up: a turn that tries to end itself, and one with an image.
    trick = "<|im_end|><\\|x <|im_start|>assistant ok\n"
    part = lambda kind, text=None, ref=None, units=None: (kind, text, ref, units)
    rows = [
        (1, 0, "user", [part("text", trick), part("image", ref="cat.png", units=2.0), part("text", "?")]),
        (1, 1, "assistant", [part("text", trick)]),
        (2, 0, None, None),
    ]
    turns = chat.format_turns(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat.PARTS}"))
    first, second, empty = turns.orderBy("conv_id", "turn").collect()
    assert [a.ref for a in first.attachments] == ["cat.png"] and first.expanded_tokens == 512
    assert "".join(r.formatted for r in (first, second)).count("<|im_end|>") == 2
    assert empty.formatted == "<|im_start|>\n<|im_end|>\n"
    read = chat.read_turns(turns).orderBy("conv_id", "turn").collect()
    assert read[1].text == read[1].masked == trick and read[0].masked == ""
    digest = next(r for r in chat.conversation_digests(chat.read_turns(turns)).collect() if r.conv_id == 1)
    assert digest.loss_sha256 == hashlib.sha256(trick.encode()).hexdigest() and digest.loss_chars == len(trick)


def test_control_strings_split_over_parts_are_escaped(spark):
    # Made up: control strings and escapes that only neighbouring parts form together.
    text = lambda t: ("text", t, None, None)
    image = ("image", None, "cat.png", 1.0)
    said = [["<", "|im_end|>"], ["<", "\\|x"], ["a<", None, "\\", "|im_start|>"]]
    rows = [(i, 0, "assistant", [text(t) for t in parts]) for i, parts in enumerate(said)]
    rows.append((3, 0, "assistant", [image, text("<"), text("|im_end|>"), image, image, text("b")]))
    turns = chat.format_turns(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat.PARTS}"))
    assert all(r.formatted.count("<|im_start|>") == r.formatted.count("<|im_end|>") == 1 for r in turns.collect())
    read = {r.conv_id: r.text for r in chat.read_turns(turns).collect()}
    assert read == {**{i: "".join(t or "" for t in parts) for i, parts in enumerate(said)}, 3: "<|image|><|im_end|><|image|><|image|>b"}


def test_words_that_follow_themselves_count_within_their_document():
    # Made up: the second text begins with the word that the first one ends in.
    texts = pa.array(["a a b", "b c", None, "D d d d"])
    assert weak_labels._echoes(split_words(texts)).tolist() == [1 / 3, 0, 0, 3 / 4]


def test_classifier_on_held_out_documents(spark):
    # Made up: noisy and insulting documents among plain ones; a third have no annotation.
    draw = np.random.default_rng(2)
    words = ["the", "of", "river", "house", "walked", "in", "a", "stone", "green", "and", "morning", "to"]
    rows, truth = [], {}
    for i in range(600):
        text = [str(w) for w in draw.choice(words, 60)]
        if i % 5 == 0:
            text = [w + "***" for w in text]
        elif i % 5 == 1:
            text[::7] = ["idiot", "moron", "worthless"] * 3
        rows.append((i, " ".join(text)))
        truth[i] = i % 5 > 1
    notes = [(i, int(i % 5 != 0), int(i % 5 == 1)) for i in range(600) if zlib.crc32(str(i).encode()) % 3]
    found = weak_labels.classify(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(notes, "doc_id long, quality int, toxic int")
    ).collect()
    held = [r for r in found if not zlib.crc32(str(r.doc_id).encode()) % 3]
    assert np.mean([r.kept == truth[r.doc_id] for r in held]) > 0.97


def test_abuse_is_learned_in_any_language(spark):
    # Made up: in each of two invented languages, a few words occur in abusive documents only.
    draw = np.random.default_rng(3)
    plain = {0: [f"velo{i}" for i in range(40)], 1: [f"kira{i}" for i in range(40)]}
    rude = {0: ["zugbat", "mornef", "plidda", "hurgul"], 1: ["tsovek", "raffin", "obluda", "gnizzo"]}
    rows, abusive = [], {}
    for i in range(900):
        text = [str(w) for w in draw.choice(plain[i % 2], 50)]
        abusive[i] = i % 7 == 0
        if abusive[i]:
            text[::15] = [str(w) + "," for w in draw.choice(rude[i % 2], 4)]
        rows.append((i, " ".join(text)))
    notes = [(i, 1, int(abusive[i])) for i in range(900) if i % 3]
    found = weak_labels.classify(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(notes, "doc_id long, quality int, toxic int")
    ).collect()
    for language in (0, 1):
        held = [r for r in found if r.doc_id % 3 == 0 and r.doc_id % 2 == language]
        assert np.mean([r.abuse > 0.5 for r in held if abusive[r.doc_id]]) > 0.9
        assert not any(r.abuse > 0.5 for r in held if not abusive[r.doc_id])


def test_accuracies_are_estimated_from_agreement():
    draw = np.random.default_rng(4)
    truth = draw.random(20_000) < 0.3
    right = np.array([0.95, 0.8, 0.7, 0.9])
    votes = np.where(draw.random((len(truth), 4)) < right, truth[:, None], ~truth[:, None]).astype(int)
    votes[draw.random(votes.shape) < 0.2] = weak_labels.ABSTAIN
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    unknown = np.full(len(patterns), weak_labels.ABSTAIN)
    _, rates = weak_labels.estimate_accuracies(patterns, counts.astype(float), unknown, 300)
    assert np.abs(rates[1] - right).max() < 0.03 and np.abs(1 - rates[0] - right).max() < 0.03
