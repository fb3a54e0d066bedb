"""A hand-written recharge log with known report values (all values made up for the tests)."""

DIMENSION = ["100 Alpha", "200 Beta extra", "201 Beta", "300 Gamma"]

LOG = [
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"3000","requestId":"201704120300170000001","receiveNotifyTime":"20170412030019500","provinceCode":"100"}',
    '{"serviceName":"RECHARGENOTIFYREQ","bussinessRst":"0000","chargefee":1000,"requestId":"201704120300450000002","receiveNotifyTime":"20170412030046000","provinceCode":"100"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0001","chargefee":"5000","requestId":"201704120359599000003","receiveNotifyTime":"20170412040000100","provinceCode":"100"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"20.50","requestId":"201704122359599990004","receiveNotifyTime":"20170413000000001","provinceCode":"200"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0","requestId":"201704130000010000005","receiveNotifyTime":"20170413000000000","provinceCode":"200"}',
    '{"serviceName":"otherReq"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"3000","requestId":"201704120300170000001","receiveNotifyTime":"20170412030019500","provinceCode":"100"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"500","requestId":"201704120301000000008","receiveNotifyTime":"20170412030100300","provinceCode":"201"}',
]


def messages(spark, lines=LOG, topic="recharge-log", partitions=2):
    """The lines as messages of a topic, spread over partitions."""
    rows = [(topic, i % partitions, 100 + i, None, v, None) for i, v in enumerate(lines)]
    return spark.createDataFrame(
        rows,
        "topic string, partition_id int, msg_offset bigint, msg_key binary, value string, ingest_ts timestamp",
    )


def dimension_lines(spark, lines=DIMENSION):
    return spark.createDataFrame([(i + 1, l) for i, l in enumerate(lines)], "line_no bigint, line string")
