"""Names and explicit schemas of the warehouse tables. Schemas are never inferred."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

# The tables of the bronze and silver layers, in load order.
SOURCE_TABLES = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)

CUSTOMER_FEED = "crm_cust_feed"
PRODUCT_FEED = "crm_prd_feed"
SALES_FEED = "crm_sales_feed"

DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"
FACT_SALES = "fact_sales"

LOAD_TIMESTAMP = "dwh_create_time"
EXTRACT_DATE = "extract_dt"
MAX_TEXT_LENGTH = 50

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema by appending nullable ``columns`` to any ``base_fields``."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


RAW_SCHEMAS = {
    CUSTOMERS: build_schema(
        cst_id=LONG,
        cst_key=TEXT,
        cst_firstname=TEXT,
        cst_lastname=TEXT,
        cst_marital_status=TEXT,
        cst_gndr=TEXT,
        cst_create_date=DATE,
    ),
    PRODUCTS: build_schema(
        prd_id=LONG,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=TIMESTAMP,
        prd_end_dt=TIMESTAMP,
    ),
    SALES: build_schema(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=LONG,
        sls_order_dt=INT,
        sls_ship_dt=INT,
        sls_due_dt=INT,
        sls_sales=INT,
        sls_quantity=INT,
        sls_price=INT,
    ),
    DEMOGRAPHICS: build_schema(cid=TEXT, bdate=DATE, gen=TEXT),
    LOCATIONS: build_schema(cid=TEXT, cntry=TEXT),
    CATEGORIES: build_schema(id=TEXT, cat=TEXT, subcat=TEXT, maintenance=TEXT),
}

FEED_SCHEMAS = {
    CUSTOMER_FEED: build_schema(*RAW_SCHEMAS[CUSTOMERS], extract_dt=DATE),
    PRODUCT_FEED: build_schema(*RAW_SCHEMAS[PRODUCTS], extract_dt=DATE),
    SALES_FEED: build_schema(*RAW_SCHEMAS[SALES], extract_dt=DATE),
}

SILVER_SCHEMAS = {
    CUSTOMERS: build_schema(*RAW_SCHEMAS[CUSTOMERS], dwh_create_time=TIMESTAMP),
    PRODUCTS: build_schema(
        prd_id=LONG,
        cat_id=TEXT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=DATE,
        prd_end_dt=DATE,
        dwh_create_time=TIMESTAMP,
    ),
    SALES: build_schema(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=LONG,
        sls_order_dt=DATE,
        sls_ship_dt=DATE,
        sls_due_dt=DATE,
        sls_sales=LONG,
        sls_quantity=INT,
        sls_price=LONG,
    ),
    DEMOGRAPHICS: build_schema(*RAW_SCHEMAS[DEMOGRAPHICS], dwh_create_time=TIMESTAMP),
    LOCATIONS: build_schema(*RAW_SCHEMAS[LOCATIONS], dwh_create_time=TIMESTAMP),
    CATEGORIES: build_schema(*RAW_SCHEMAS[CATEGORIES], dwh_create_time=TIMESTAMP),
}

GOLD_SCHEMAS = {
    DIM_CUSTOMERS: build_schema(
        customer_key=LONG,
        customer_id=LONG,
        customer_number=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        country=TEXT,
        marital_status=TEXT,
        gender=TEXT,
        birthdate=DATE,
        create_date=DATE,
    ),
    DIM_PRODUCTS: build_schema(
        product_key=LONG,
        product_id=LONG,
        product_number=TEXT,
        product_name=TEXT,
        category_id=TEXT,
        category=TEXT,
        subcategory=TEXT,
        maintenance=TEXT,
        cost=INT,
        product_line=TEXT,
        start_date=DATE,
    ),
    FACT_SALES: build_schema(
        order_number=TEXT,
        product_key=LONG,
        customer_key=LONG,
        order_date=DATE,
        shipping_date=DATE,
        due_date=DATE,
        sales_amount=LONG,
        quantity=INT,
        price=LONG,
    ),
}
