SELECT *
FROM ${loadable_sales}
