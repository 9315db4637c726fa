"""Batch CSV input for nine synthetic customers whose expected results are calculated by hand."""

from pathlib import Path

FILES = {
    "raw_customers.csv": """\
customer_id,email,phone,birth_date,created_at,state,segment
c1,ana@example.com,(11) 98765-4321,1990-01-01,2020-01-01,SP,retail
c2," ANA@Example.com ",11987654321,,2021-01-01,SP,retail
c3,bo@example.com,+55 11 98765-4321,,2020-02-01,SP,fleet
c4,bo@example.com,,,,SP,fleet
c5,,1133334444,,2020-03-01,SP,retail
c6,,,,2020-04-01,RJ,retail
c7,cy@example.com,01198765432,,2020-05-01,SP,fleet
c8,di@example.com,,,2020-06-01,SP,retail
c9,ed@example.com,,,2020-07-01,RJ,retail
""",
    "raw_interactions.csv": """\
interaction_id,customer_id,interaction_date,channel,campaign_id,outcome,duration_seconds
i1,c1,2024-03-03 00:00:00,email,k1,interested,60
i2,c1,2024-03-02 23:59:59,phone,k1,no_answer,-5
i3,c1,2024-05-31 18:00:00,sms,k3,interested,0
i4,c3,2024-06-01 06:00:00,phone,,interested,
i5,c3,2024-03-31 00:00:00,email,k1,,30
i6,c5,2023-12-04 00:00:00,phone,,no_answer,10
i7,c7,2023-12-03 23:00:00,phone,,no_answer,10
i8,c2,2024-03-10 00:00:00,email,k1,interested,10
i9,x1,2024-03-10 00:00:00,email,k1,interested,10
""",
    "raw_transactions.csv": """\
customer_id,transaction_date,transaction_type,amount
c1,2023-01-01 00:00:00,purchase,500
c1,2023-06-01 00:00:00,purchase,-200
c1,2023-01-01 00:00:00,service,50
c1,2024-01-01 00:00:00,service,50
c1,2024-01-11 18:00:00,service,50
c3,2022-01-01 00:00:00,purchase,0
c3,2022-12-01 00:00:00,purchase,400
c3,2023-01-02 00:00:00,service,50
c5,2024-05-01 00:00:00,purchase,300
c5,2024-05-02 00:00:00,purchase,
c7,2024-05-01 00:00:00,purchase,300
c7,2024-04-01 00:00:00,test_drive,0
c8,2024-05-01 00:00:00,purchase,100
c2,2023-01-01 00:00:00,purchase,900
x1,2023-01-01 00:00:00,purchase,900
""",
    "raw_campaigns.csv": """\
campaign_id,channel,start_date,end_date
k1,email,2024-03-01,2024-03-31
k2,email,2023-01-01,2023-01-31
k3,sms,2024-05-01,2024-05-31
""",
}


def write_example(data_dir: Path, **overrides: str | None) -> str:
    """Write the example CSV files. An override replaces a table's content, or omits it if None."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, text in FILES.items():
        text = overrides.get(name.removesuffix(".csv"), text)
        if text is not None:
            (data_dir / name).write_text(text, encoding="utf-8", newline="")
    return str(data_dir)
