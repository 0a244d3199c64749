"""A small test dataset in which nearly every row is an edge case. All data, including corrupt rows, is synthetic."""

from datetime import datetime, timezone

from tests.helpers import make_numbered_rows

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
SPECIAL_CHARS_NAME = 'caf\xe9 "q"+%20'


def at(month, day=15, hour=12):
    return datetime(2025, month, day, hour, tzinfo=timezone.utc)


_BYTE_FILE_ROWS = [
    (
        "a.bytes",
        "data/bytes",
        at(1),
        "00401000 00 00 FF 8B 00 00\r\n00401010 8B ?? 00 00 00 00 00 00",
    ),
    ("a.BYTES", "data/bytes/redump", at(6, 1, 0), "00 8B 00 00 unseen"),
    ("b.bytes", "data/bytes", at(1, 31, 23), "FF FF E8 FF E8 FF FF C3"),
    ("c.v2.bytes", "data/bytes", at(2), f"{BOM}00 00{WIDE_SPACE}8B\x1c00 00 ff 00"),
    ("d.bytes", "data/bytes", at(3), "E8 FF E8 C3 FF FF"),
    ("e.bytes", "data/bytes", at(5, 31, 23), "00 00 00 90 8B"),
    ("twin1.bytes", "data/bytes", at(2), "AA BB AA BB CC"),
    ("twin2.bytes", "data/bytes", at(2), "AA BB AA BB CC"),
    ("empty.bytes", "data/bytes", at(1), ""),
    ("null.bytes", "data/bytes", at(4), None),
    ("tie.bytes", "data/bytes", at(4), "AA BB AA BB CC AA"),
    ("alien.bytes", "data/bytes", at(4, 15, 23), "11 22 33 44 55"),
    ("blank.bytes", "data/bytes", at(4), " \r\n\xa0"),
    ("short", "data/bytes", at(4), "FF"),
    (f"{SPECIAL_CHARS_NAME}.bytes", "data/bytes", at(5), "FF E8 FF C3 E8"),
    (".hidden", "data/bytes", at(5), "00 00 8B 00"),
    (" A.bytes ", "data/bytes", at(5), "?? ?? ??"),
    ("sample.bytes", "data/bytes/drop/1", at(6), "00 00 8B " * 20),
    ("sample.bytes", "data/bytes/drop/2", at(6), "FF E8 00 00"),
]
_ASM_FILE_ROWS = [
    (
        "a.asm",
        "data/asm",
        at(1),
        "push ebp\r\nmov ebp, esp ; caf\xe9\r\npush eax\nmov call unseen",
    ),
    ("b.asm", "data/asm", at(2), "xor eax mov XOR call xor push"),
    ("c.v2.asm", "data/asm", at(2), "push mov push mov eax"),
    ("d.asm", "data/asm", at(3), "xor call xor mov push"),
    ("e.asm", "data/asm", at(3), "mov push"),
    ("e.asm.", "data/asm/redump", at(3), "mov"),
    ("empty.asm", "data/asm", at(3), ""),
    ("only.asm", "holdout/asm", at(4), f"{BOM}push mov push mov call std"),
    ("tie.asm", "holdout/asm", at(4), "xor call xor nop"),
    ("null.asm", "holdout/asm", at(4), None),
    (f"{SPECIAL_CHARS_NAME}.asm", "holdout/asm", at(4), "never seen before"),
    ("_hidden.asm", "holdout/asm", at(4), "mov mov"),
]
_DUMP_LINES = [
    ("image", 1, "00401000 00 8B"),
    ("image", 2, None),
    ("image", 1023, "00"),
    ("image", 1024, "?? ff"),
    ("image", 5000, "FF"),
    ("image", 2**40, "E8 FF C3 00"),
    ("image", -7, "90"),
    ("pair", 1, "FF E8"),
    ("nothing", 1, " "),
]
_OBJECTS = [
    ("bytes/kept.bytes", at(1), b"\xff\xfe\x00"),
    ("bytes/changed.bytes", at(5, 1, 0), b"same"),
    ("bytes/changed.bytes", at(4, 30, 23), b"same"),
    ("bytes/broken.bytes", at(2), b"good"),
    ("bytes/broken.bytes", at(6), None),
    ("bytes/new.bytes", at(6), b""),
    ("asm/kept.asm", at(3), b"mov"),
    ("asm/new.asm", at(3), None),
    ("bytes/KEPT.bytes", at(3), b"stray"),
]
_VERDICTS = [
    "name, label",
    "a, 2",
    "b,2\r",
    "",
    "a ,\t1",
    "c.v2, 1, old",
    "d, 1",
    "tie,",
    ",9",
    "null",
    "null, 3",
]

TABLES = {
    "byte_files": _BYTE_FILE_ROWS + _BYTE_FILE_ROWS[:3] + _BYTE_FILE_ROWS[-2:],
    "asm_files": _ASM_FILE_ROWS + _ASM_FILE_ROWS[:2],
    "dump_lines": _DUMP_LINES + _DUMP_LINES[:3],
    "bucket_objects": _OBJECTS + _OBJECTS[:2],
    "manifest_lines": make_numbered_rows(
        train=[
            "a",
            " b\r",
            "",
            "c.v2",
            "d",
            "a",
            "empty",
            "gone",
            "a",
            "twin1",
            "twin2",
            "null",
            "e",
        ],
        test=[
            "tie",
            "drop/1/sample",
            "drop/2/sample",
            SPECIAL_CHARS_NAME,
            "\t",
            "blank",
            "b",
            "alien",
            "A",
        ],
        asm_train=["a", "b", "c.v2", "", "d", "e"],
        asm_test=["only", "tie", "null", "tie", SPECIAL_CHARS_NAME],
        fetch=["kept", " changed\r", "broken", "new", "", "gone", "kept"],
    )
    + [("lot/1", 30, "x"), ("lot/1", 10, "")],
    "label_lines": make_numbered_rows(
        train=["1", "2\r", "9", " 1", "2", "2", "3", "", "1", "10", "9", "1"],
        test=["10", "1", "2", "2", "", "1", "2", "7", "1"],
        asm_train=["1", "2", "1", "1", "2"],
        asm_test=["1", "1", "1", "2"],
        orphan=["1"],
    )
    + [("lot/1", 1, " 4"), ("lot/1", 2, "")],
    "label_csv_lines": list(enumerate(_VERDICTS, start=1))[::-1],
    "train_labels": [
        ("a", "1"),
        ("b", "2"),
        ("c.v2", "1"),
        ("d", "2"),
        ("e", "1"),
        ("twin1", "10"),
        ("twin2", "9"),
        ("empty", "3"),
        ("ghost", "0"),
        ("alien", None),
        ("null", None),
    ],
    "expected_labels": [
        ("tie", "9"),
        ("alien", "77"),
        (SPECIAL_CHARS_NAME, "2"),
        ("", "1"),
        ("short", None),
        ("a", "2"),
    ],
    "term_weights": [
        ("00", 0.5),
        ("FF", -2.0),
        ("8B", 0.0),
        ("E8", None),
        ("never", 3.0),
    ],
    "opcodes": [
        ("mov",),
        ("mov",),
        ("push",),
        ("call",),
        ("xor",),
        ("std ",),
        ("",),
        (None,),
    ],
    "documents": [
        (1, "the cat sat on the mat, the end", "en"),
        (2, "the cat sat on the mat, the end", "en"),
        (3, f"der B\xe4r{WIDE_SPACE}sa\xdf auf der Matte the", "de"),
        (4, None, "fr"),
        (6, "cafe\N{COMBINING ACUTE ACCENT} abc1 ab", None),
        (-5, "der B\xe4r", "de"),
        (10, "the\N{ZERO WIDTH SPACE}cat the\ncat", None),
        (15, " ", "en"),
    ],
}
