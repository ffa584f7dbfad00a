-- Each combined US line with a ZIP, with its ZIP's buyer count and top category (view `report`).
SELECT l.zip AS ZipCode, l.buyer AS CustomerAlternateKey, l.category AS EnglishProductCategoryName,
       l.qty AS OrderQuantity, l.revenue AS Revenue,
       r.DistinctBuyers AS NumberofBuyers, r.MostPopularProductCategory
FROM combined_lines l JOIN report r ON l.zip = r.ZipCode
