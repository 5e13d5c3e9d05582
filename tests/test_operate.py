"""The operating commands, with the topic and the database replaced at the point of connection."""

import json

from pnlscope import operate, sinks


def call(spark, *arguments):
    operate.run(spark, operate._parser().parse_args(list(map(str, arguments))))


def test_publish_sends_every_line(spark, tmp_path, monkeypatch, capsys):
    # Made-up input files.
    (tmp_path / "base_1.csv").write_text("busDate,dealId\nd,A,p,f,1,2.5\n")
    (tmp_path / "whatif_1.csv").write_text("d,A,p,f,1,3.5\n")
    sent = []
    monkeypatch.setattr(sinks, "write_messages_kafka",
                        lambda rows, brokers, topic: sent.append((brokers, topic, rows.count())) or sent[-1][2])
    call(spark, "publish", tmp_path / "base_1.csv", tmp_path / "whatif_1.csv", "--brokers", "b", "--topic", "t")
    assert sent == [("b", "t", 3)] and "3 messages" in capsys.readouterr().out
