"""Dataset definitions: file name keywords, columns and data types.

Jobs use English column names. Each field also defines the header used in the marketplace
exports, so files may use either.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

# Cell values treated as null on an exact match: the shops' own placeholders, followed by those
# written by spreadsheets and data tools.
MISSING_TOKENS = (
    "n/a",
    "na",
    "--",
    "Null",
    "NULL",
    "\t",
    "",
    "null",
    "N/A",
    "NA",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

FAILED_FETCH = "获取失败"  # Placeholder the download tool writes when a fetch fails.
NO_PARCEL = "无需物流"  # Placeholder tracking number for orders that need no delivery.
NO_SKU = "-"  # Placeholder SKU for items without variants.
YES, NO = "是", "否"  # Display values for boolean flags.

MAX_TEXT_LENGTH = 512  # Maximum length of a database text column, in characters.

# Lineage columns. Sorting by them restores the original file order.
SOURCE_FILE = ("source_dir", "source_file")
FILE_ORDER = (*SOURCE_FILE, "source_seq")


class FieldKind(Enum):
    """Logical type of a field. The value is the Spark type it is parsed to."""

    TEXT = "string"
    TIME = "timestamp_ntz"
    COUNT = "bigint"
    NUMBER = "double"
    MONEY = "decimal(19,2)"


@dataclass(frozen=True)
class Field:
    """A column definition. ``kept=False`` excludes it from the stores and the mart."""

    name: str
    header: str
    kind: FieldKind = FieldKind.TEXT
    kept: bool = True


@dataclass(frozen=True)
class Dataset:
    """A set of CSV files identified by a keyword in the file name."""

    name: str
    keyword: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def kinds(self) -> dict[str, FieldKind]:
        return {field.name: field.kind for field in self.fields}

    @property
    def kept_kinds(self) -> dict[str, FieldKind]:
        return {field.name: field.kind for field in self.fields if field.kept}

    @property
    def names_by_header(self) -> dict[str, str]:
        return {field.header: field.name for field in self.fields}

    @property
    def headers_by_name(self) -> dict[str, str]:
        return {field.name: field.header for field in self.fields}


SHOP = Field("shop", "店铺名")
DOWNLOADED_AT = Field("downloaded_at", "下载时间", FieldKind.TIME)


@dataclass(frozen=True)
class Export(Dataset):
    """Fact data downloaded from the marketplace and appended to a store.

    Rows missing any ``required`` value are rejected. If ``version_order`` is set, each load is
    deduplicated to the latest row per order line by those columns. ``snapshots`` marks files from
    the download tool, which have the download time in their name and may contain failed fetches.
    """

    store: str
    required: tuple[str, ...]
    version_order: tuple[str, ...] = ()
    snapshots: bool = False

    @property
    def store_fields(self) -> list[Field]:
        kept_fields = [field for field in self.fields if field.kept]
        return (
            [SHOP, *kept_fields, DOWNLOADED_AT]
            if self.snapshots
            else [SHOP, *kept_fields]
        )

    @property
    def store_columns(self) -> list[str]:
        return [field.name for field in self.store_fields]

    @property
    def store_schema(self) -> str:
        columns = (f"{field.name} {field.kind.value}" for field in self.store_fields)
        return ", ".join(["row_id bigint", *columns])

    @property
    def text_schema(self) -> str:
        columns = (f"{name} string" for name in self.columns)
        return ", ".join(
            ["source_dir string, source_file string, source_seq bigint", *columns]
        )


@dataclass(frozen=True)
class Lookup(Dataset):
    """A manually maintained lookup table. If ``extensible``, the mart includes its extra columns."""

    keys: tuple[str, ...]
    extensible: bool = True

    @property
    def has_numbers(self) -> bool:
        return any(kind is not FieldKind.TEXT for kind in self.kept_kinds.values())


# The keywords and headers below match the marketplace's files and the shops' lookup tables.
ORDERS = Export(
    name="order_exports",
    store="order_store",
    keyword="xlsx",
    required=("order_id", "sub_order_id", "downloaded_at"),
    version_order=("order_id", "downloaded_at"),
    snapshots=True,
    fields=(
        Field("order_id", "订单号"),
        Field("sub_order_id", "子订单号"),
        Field("status", "子订单状态"),
        Field("ordered_at", "拍下时间", FieldKind.TIME),
        Field("paid_at", "付款时间", FieldKind.TIME),
        Field("shipped_at", "子订单发货时间", FieldKind.TIME),
        Field("closed_at", "交易结束时间", FieldKind.TIME),
        Field("item_id", "商品数字ID"),
        Field("sku_id", "SKUID"),
        Field("item_attributes", "属性"),
        Field("merchant_code", "商家编码"),
        Field("item_title", "宝贝名称"),
        Field("quantity", "数量", FieldKind.COUNT),
        Field("province", "省"),
        Field("city", "市"),
        Field("district", "区"),
        Field("tracking_no", "快递单号"),
        Field("line_tracking_no", "子订单运单号"),
        Field("total_price", "总价", FieldKind.MONEY),
        Field("price", "价格", FieldKind.MONEY),
        Field("unit_price", "单价", FieldKind.MONEY),
        Field("list_price", "淘宝单价", FieldKind.MONEY),
        Field("purchase_price", "实际单价", FieldKind.MONEY),
        Field("amount_payable", "实付金额", FieldKind.MONEY),
        Field("shipping_fee", "运费", FieldKind.MONEY),
        Field("amount_received", "实际收到金额", FieldKind.MONEY),
        Field("points_used", "买家使用积分", FieldKind.MONEY),
        Field("rebate", "满返红包", FieldKind.MONEY),
        Field("staged_payment_status", "分阶段付款订单状态"),
        Field("staged_amount_paid", "分阶段付款已付金额", FieldKind.MONEY),
        Field("instalments", "花呗分期期数", FieldKind.COUNT),
        Field("refund_status", "退款状态"),
        Field("refund_goods_status", "退款货物状态"),
        Field("refund_requested_at", "退款申请时间", FieldKind.TIME),
        Field("refund_updated_at", "退款更新时间", FieldKind.TIME),
        Field("refund_amount", "退款金额", FieldKind.MONEY),
        Field("refund_stage", "退款阶段"),
        Field("refund_reason", "退款原因"),
        Field("return_required", "买家是否需要退货"),
        Field("return_tracking_no", "退货运单号"),
        Field("discount_share", "优惠分摊", FieldKind.MONEY),
        Field("discount_amount", "优惠金额", FieldKind.MONEY),
        Field("discount_detail", "优惠详情"),
        Field("buyer_message", "买家留言"),
        Field("seller_note", "卖家备注"),
        Field("seller_note_flag", "卖家备注旗帜"),
        Field("buyer_reviewed", "买家是否评价"),
        Field("payment_txn_id", "支付宝交易号"),
        Field("image_url", "主图链接", kept=False),
        Field("item_url", "宝贝链接", kept=False),
        Field("seller_reviewed", "卖家是否评价", kept=False),
        Field("presale_ship_by", "预售订单最晚发货日期", kept=False),
        Field("order_shipped_at", "发货时间", FieldKind.TIME, kept=False),
        Field("total_units", "总件数", FieldKind.NUMBER, kept=False),
        Field("cod_fee", "货到付款服务费", FieldKind.NUMBER, kept=False),
        Field("card_amount", "信用卡支付金额", FieldKind.NUMBER, kept=False),
    ),
)

SETTLEMENTS = Export(
    name="settlement_exports",
    store="settlement_store",
    keyword="结算明细",
    required=("affiliate", "settled_at"),
    fields=(
        Field("affiliate", "来源或淘客昵称"),
        Field("leader", "团长名称"),
        Field("plan_name", "计划名称"),
        Field("created_at", "创建时间", FieldKind.TIME),
        Field("received_at", "确认收货时间", FieldKind.TIME),
        Field("settled_at", "淘客结算时间", FieldKind.TIME),
        Field("item_id", "商品ID"),
        Field("deal_quantity", "成交商品数", FieldKind.COUNT),
        Field("deal_amount", "实际成交价格", FieldKind.MONEY),
        Field("commission", "佣金", FieldKind.MONEY),
        Field("service_fee", "服务费金额", FieldKind.MONEY),
        Field("order_id", "淘宝父订单编号"),
        Field("sub_order_id", "淘宝子订单编号"),
        Field("item_title", "商品名称", kept=False),
        Field("commission_rate", "佣金比例", kept=False),
        Field("service_fee_rate", "服务费率", kept=False),
    ),
)

REFUNDS = Export(
    name="refund_exports",
    store="refund_store",
    keyword="维权",
    required=("claim_completed_at",),
    version_order=("order_id", "claim_completed_at"),
    fields=(
        Field("order_id", "淘宝订单编号"),
        Field("sub_order_id", "淘宝子订单编号"),
        Field("claim_status", "维权状态"),
        Field("order_settled_at", "订单结算时间", FieldKind.TIME),
        Field("claim_completed_at", "维权完成时间", FieldKind.TIME),
        Field("returned_deal_amount", "维权退款金额", FieldKind.MONEY),
        Field("returned_service_fee", "应退回服务费", FieldKind.MONEY),
        Field("returned_commission", "应退回佣金", FieldKind.MONEY),
        Field("item_title", "商品名称", kept=False),
        Field("claim_created_at", "维权创建时间", FieldKind.TIME, kept=False),
    ),
)

COUPONS = Lookup(
    name="coupons",
    keyword="coupon",
    keys=("order_id",),
    extensible=False,
    fields=(
        Field("order_id", "订单号"),
        Field("coupon_info", "优惠券信息"),
        Field("coupon_type", "优惠券类型"),
        Field("discount_group", "优惠分组"),
        Field("voucher_type", "购物券类型"),
        Field("voucher_amount", "购物券金额", FieldKind.MONEY),
    ),
)

# All affiliate attributes, such as tier or channel, are extra columns added by the shops.
AFFILIATES = Lookup(
    name="affiliates",
    keyword="taoke_info",
    keys=("affiliate",),
    fields=(Field("affiliate", "淘客昵称"),),
)

PLACE_ALIASES = Lookup(
    name="place_aliases",
    keyword="city_un",
    keys=("alias_key",),
    fields=(
        Field("alias_key", "标识a"),
        Field("province", "省份", kept=False),
        Field("place_name", "省管市", kept=False),
        Field("mapped_province", "对应省"),
        Field("mapped_city", "对应市"),
    ),
)

CITIES = Lookup(
    name="cities",
    keyword="geo_city",
    keys=("province", "city"),
    fields=(
        Field("province_no", "省编号", kept=False),
        Field("area", "行政区域", kept=False),
        Field("province", "省份"),
        Field("city", "城市"),
        Field("map_city", "tableau城市", kept=False),
        Field("province_abbr", "省份简称"),
        Field("population", "人口", FieldKind.NUMBER),
        Field("latitude", "纬度", FieldKind.NUMBER),
        Field("longitude", "经度", FieldKind.NUMBER),
    ),
)

PRODUCTS = Lookup(
    name="products",
    keyword="product",
    keys=("item_id", "sku_id"),
    fields=(
        Field("item_id", "商品ID"),
        Field("sku_id", "SKUID"),
        Field("sku_label", "商品SKU", kept=False),
        Field("product_group", "商品分组"),
        Field("bundle_size", "组合件数", FieldKind.NUMBER),
    ),
)

EXPORTS = (ORDERS, SETTLEMENTS, REFUNDS)
LOOKUPS = (COUPONS, AFFILIATES, PLACE_ALIASES, CITIES, PRODUCTS)

# Chinese headers for the mart and its reports: the input headers plus mart-specific ones.
MART_HEADERS = {
    **COUPONS.headers_by_name,
    **AFFILIATES.headers_by_name,
    **CITIES.headers_by_name,
    **PRODUCTS.headers_by_name,
    **ORDERS.headers_by_name,
    "item_id": "商品ID",
    "quantity": "购买数量",
    "purchase_price": "购买价格",
    "amount_payable": "应付货款",
    "leader": "团长",
    "settled_at": "淘客结算时间",
    "net_deal_amount": "淘客成交金额",
    "net_commission": "淘客佣金",
    "net_service_fee": "淘客服务费",
    "is_paid": "是否付款",
    "is_affiliate": "是否淘客",
    "is_shipped": "是否发货",
    "is_refunded": "是否退款",
    "is_closed": "是否完结",
    "used_voucher": "是否使用购物券",
}
