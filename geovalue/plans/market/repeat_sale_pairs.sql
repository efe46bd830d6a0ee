WITH daily AS (
    SELECT *, [postcode, primary_addressable_object_name, secondary_addressable_object_name, street]
                  AS home
    FROM property_sales
    WHERE postcode != ''
    QUALIFY row_number() OVER (PARTITION BY home, date_of_transfer ORDER BY db_id) = 1
)
SELECT this.db_id, this.county, this.date_of_transfer, this.price,
       past.db_id AS previous_db_id, past.date_of_transfer AS previous_date,
       past.price AS previous_price, this.price / nullif(past.price, 0) AS price_ratio
FROM daily this
ASOF JOIN daily past ON this.home = past.home AND this.date_of_transfer > past.date_of_transfer
