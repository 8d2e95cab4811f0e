"""Synthetic test uploads: hand-picked edge cases and random file sets that include deliberately corrupted files."""

import datetime
import random

from tests.workbook_samples import raw_workbook, workbook

FLAT_HEADER = b"SellerName,Category,Price,Quantity"

EQUAL_BY_VALUE = (
    b"n,f,t,big\n1,true,1,9007199254740993\n1.0,TRUE,1,9007199254740993\n"
    b" +1e0,True,1,9007199254740992\n-0,,x,\n0.0,NA,x,\n"
)
TRUNCATED_WORKBOOK = workbook([["a"], [1]])[:300]
LARGE_CSV = (
    FLAT_HEADER
    + "".join(
        f"\nS{row % 3},C{row % 2},{row % 8700}.5,1" for row in range(9000)
    ).encode()
)

EDGE_CASE_SETS = [
    [
        (
            "a/b/Sales.CSV",
            b'\xef\xbb\xbf\r\n \t\r a ,a,,"b\r\nb",a\r1\r,,\r" "\r""\r"x""y"z"w,27",\\,"p\n\n \nq"',
        )
    ],
    [("numbers.csv", EQUAL_BY_VALUE)],
    [("spaces.csv", b"a,b\nx,\nx, \n,\n , \nNA,null\nx\xc2\xa0,N/A\n")],
    [("header_only.csv", FLAT_HEADER), ("more.csv", b"Category,Shelf\n")],
    [
        ("latin.csv", b'a\n"caf\xe9'),
        ("open.csv", b'a\n1,2,3\n"x'),
        ("none.csv", b" \n\t\n"),
        ("long.csv", b"a,b\n1,2,\n"),
    ],
    [
        ("old.xls", b"a\n1"),
        ("csv", b"a\n1"),
        ("cut.xlsx", TRUNCATED_WORKBOOK),
        ("bare.xlsx", raw_workbook("")),
    ],
    [("all.csv", FLAT_HEADER + b"\nAll,Tea,1,1\n")],
    [("price.csv", FLAT_HEADER + b'\nAna,Tea,"1,5",1\n')],
    [("quantity.csv", FLAT_HEADER + b"\nAna,Tea,1,1\n,,1,two\n")],
    [("date.csv", FLAT_HEADER + b",SaleDate\nAna,Tea,1,1,2023-02-29\n")],
    [
        (
            "month.csv",
            FLAT_HEADER + b",Month\nAna,Tea,2,1,3\nAna,Tea,5,1,3.5\nBo,tea,,1,04\n",
        )
    ],
    [
        (
            "both.csv",
            FLAT_HEADER
            + b",Month,SaleDate\nAna,Tea,2,1,3,\nAna,Tea,4,1,3,2024-07-01\n",
        )
    ],
    [("nobody.csv", FLAT_HEADER + b",SaleDate\n,Tea,2,1,2024-07-01\n")],
    [
        ("s.csv", FLAT_HEADER + b",k\nAna,Tea,2,1,\nAna,Tea,3,1,1\n"),
        ("p.csv", b"k,Price\n,9\nNA,8\n1.0,7\n", "k"),
    ],
    [("s.csv", b"k,v,v_x\n1,2,3\n"), ("clash.csv", b"k,v\n1,4\n", "k")],
    [
        ("s.csv", b"k,v\n1,2\n"),
        ("t.csv", b"k,v\n1,4\n", "k"),
        ("gone.csv", b"v,w\n4,5\n"),
    ],
    [(f"{n}.csv", f"k{n},k{n + 1}\n{n},{n + 1}\n,x\n".encode()) for n in range(11)],
    [
        ("s.csv", b"Product ID,product_id,_\nA,A\nB , \n"),
        ("p.csv", b"PRODUCTID,product_id,__\nB,NA\nA,\nC,\n"),
    ],
    [
        (
            "twin.xlsx",
            workbook(
                [
                    ["n", " when"],
                    [12.5, datetime.date(2024, 2, 29)],
                    [None, None],
                    [True, "x "],
                ]
            ),
        )
    ],
    [("twin.csv", b"n,when\nTrue,x\n12.50,2024-02-29\n1.25e1,2024-02-29\n")],
    [
        (
            "sales.csv",
            b"Price,Quantity,ProductID,OrderID\n1.50,2,P1,O1\nx,y,NA,\n1.5, 2,P1 ,O1\n",
        )
    ]
    * 2,
    [("gaps.xlsx", workbook([[None, "b"], [], [None, None, None, 0]]))],
    [("long.csv", LARGE_CSV)],
]

NAMES = "OrderID,ProductID,productid,Price,Quantity,Category,SellerName,Month,Region, Region".split(
    ","
)
CELLS = [
    "1",
    "1.0",
    " 1",
    "2",
    "02",
    "",
    " ",
    "NA",
    "true",
    "TRUE",
    "x",
    '"x"',
    '"a,b"',
]


def _random_file(rng):
    header = rng.sample(NAMES, rng.randint(1, 3))
    cells = rng.choice([CELLS, CELLS[:6], CELLS[:6]])
    table = [header] + [
        [rng.choice(cells) for _ in header] for _ in range(rng.randrange(6))
    ]
    merge_key = rng.choice([None, None, header[0]])
    if rng.random() < 0.3:
        return (
            "f.xlsx",
            workbook([[cell or None for cell in row] for row in table]),
            merge_key,
        )
    corrupt_suffix = rng.choice([""] * 20 + ['\n"', "\n,,,,"])
    return (
        "f.csv",
        (
            rng.choice(["\n", "\r\n", "\r"]).join(map(",".join, table)) + corrupt_suffix
        ).encode(),
        merge_key,
    )


def make_edge_case_uploads(seed):
    """Generate rows for the uploads table. The last set is skewed, holding about a third of all files."""
    rng = random.Random(seed)
    sizes = [rng.randint(1, 5) for _ in range(50)] + [100]
    sets = EDGE_CASE_SETS + [[_random_file(rng) for _ in range(size)] for size in sizes]
    files = [
        (set_id, index, *file)
        for set_id, set_files in enumerate(sets)
        for index, file in enumerate(set_files)
    ]
    uploads = []
    for file_id, (set_id, index, name, data, *merge_key) in enumerate(files):
        file_no = index if set_id < len(EDGE_CASE_SETS) else rng.randrange(4)
        uploads.append(
            (file_id, set_id, file_no, name, merge_key[0] if merge_key else None, data)
        )
    return uploads
