WITH {decoded_orders}
SELECT kafka_partition, kafka_offset, CAST(NULL AS VARCHAR) AS msg_key,
       to_json({'order_id': order_id, 'user_id': user_id, 'product': product, 'quantity': quantity,
                'price': price, 'retry_count': retry_count, 'error_message': error_message}) AS payload
FROM orders
